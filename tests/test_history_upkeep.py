"""Tests for importing, exporting, merging and compacting the snapshot history.

The malformed CSV lines and edge-case labels are synthetic.
"""

from itertools import product

from periodburn.plans import history_upkeep
from periodburn.sources import history_csv
from periodburn.sources.history_store import HistoryStore
from periodburn.sources.schemas import HISTORY_SCHEMA
from tests.building import list_data_files, make_df, history_row, values
from tests.comparing import assert_same_rows

HEADER = ",".join(HISTORY_SCHEMA.names)


def line(stamp="2018-06-14 09:00:00", status='"Dijra var"', count="1"):
    return f'{stamp},"ELET","Halozat",{status},"Fuggo","N",2018-06-01,"Aktualis",NA,{count},2'


def write_and_read_lines(spark, tmp_path, *lines):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "history.csv").write_text("\r\n".join(lines))
    return history_csv.read_lines(spark, str(tmp_path / "files"))


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    invalid_lines = {
        line()[:40]: "malformed",
        line() + line(): "malformed",
        line().replace(",", ";"): "malformed",
        line(status='"a ""b"""'): "malformed",
        " ": "malformed",
        line(stamp="########"): "no_stamp",
        line(count="n/a"): "no_count",
    }
    lines_df = write_and_read_lines(
        spark,
        tmp_path,
        HEADER,
        line(status='" a, b"'),
        "",
        '"snapshot_at"',
        *invalid_lines,
    )
    valid_df = history_upkeep.parse_and_quarantine_lines(
        lines_df, str(tmp_path / "quarantine")
    )
    assert_same_rows(valid_df, [history_row("06-14 09:00", status=" a, b")])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df.select("line_text", "problem"), invalid_lines.items()
    )
    assert all(
        name.endswith("history.csv") for name in values(quarantine_df, "file_name")
    )


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "ő",
        "🙂",
        "#",
        "NA",
        "\0",
        "\ufeff",
    ]
    statuses = {"".join(parts) for parts in product(tokens, repeat=3)} - {"", "NA"}
    rows = [
        history_row("03-25 02:00:00.000001", status=status, mean=0.1 + 0.2)
        for status in statuses
    ]
    rows += [
        history_row("06-14", mean=mean)
        for mean in (float("inf"), float("nan"), 1e-300, None)
    ]
    history_csv.write_history_csv(make_df(spark, HISTORY_SCHEMA, rows), str(tmp_path))
    assert_same_rows(history_csv.read_exported_csv(spark, str(tmp_path)), rows)


def test_export_overwrites_and_append_preserves_existing_files(spark, tmp_path):
    def export_snapshot(stamp, append):
        df = make_df(spark, HISTORY_SCHEMA, [history_row(stamp, status="")])
        history_csv.write_history_csv(df, str(tmp_path), append)

    export_snapshot("06-13 09:00", append=False)
    export_snapshot("06-14 09:00", append=False)
    (first_file,) = list_data_files(tmp_path)
    export_snapshot("06-15 09:00", append=True)
    assert first_file.read_text().splitlines() == [
        HEADER,
        "2018-06-14 09:00:00,ELET,Halozat,NA,Fuggo,N,2018-06-01,Aktualis,NA,1,2.0",
    ]
    expected = [
        history_row(stamp, status=None) for stamp in ("06-14 09:00", "06-15 09:00")
    ]
    assert_same_rows(history_csv.read_exported_csv(spark, str(tmp_path)), expected)
    parsed_df = history_csv.parse_lines(history_csv.read_lines(spark, str(tmp_path)))
    assert_same_rows(parsed_df.select(HISTORY_SCHEMA.names), expected)


def test_import_can_overwrite_its_own_source(spark, tmp_path):
    rows = [history_row("06-13 09:00", 1), history_row("06-14 09:00", 2)]
    history_upkeep.import_history(make_df(spark, HISTORY_SCHEMA, rows), str(tmp_path))
    store = HistoryStore(spark, str(tmp_path))
    history_upkeep.import_history(
        store.read().filter("proposal_count = 2"), str(tmp_path)
    )
    assert_same_rows(store.read(), rows[1:])


def test_merge_inserts_missing_snapshots_in_full_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "history")
    existing_rows = [history_row("06-14 09:00", 5)] * 2
    HistoryStore(spark, path).overwrite(make_df(spark, HISTORY_SCHEMA, existing_rows))
    lines_df = write_and_read_lines(
        spark, tmp_path, line(), *[line("2018-06-14 08:00:00")] * 2, line("2018-06-13")
    )
    expected = [*existing_rows, *[history_row("06-14 08:00")] * 2, history_row("06-13")]
    for _ in range(2):
        merged_df = history_upkeep.merge_archive(
            lines_df, path, str(tmp_path / "quarantine")
        )
        assert_same_rows(merged_df, expected)


def test_in_place_compaction_retains_every_day_and_is_idempotent(spark, tmp_path):
    retained_rows = [
        history_row("06-13 09:00"),
        history_row("06-14 17:00", 7, mean=1.0),
    ]
    dropped_rows = [
        history_row("06-14 16:00", 99),
        history_row("06-14 17:00", 7, mean=None),
        history_row("06-14 17:00", 6, mean=9.0),
    ]
    HistoryStore(spark, str(tmp_path)).overwrite(
        make_df(spark, HISTORY_SCHEMA, retained_rows * 2 + dropped_rows)
    )
    for _ in range(2):
        assert_same_rows(
            history_upkeep.compact_history(spark, str(tmp_path), str(tmp_path)),
            retained_rows,
        )

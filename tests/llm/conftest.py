import pickle
import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

STANDALONE_UNPICKLE_SCRIPT = """
import pickle, sys
import pyspark.core.broadcast
pyspark.core.broadcast._from_id = lambda number: None
sys.modules["periodburn"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="package", autouse=True)
def tasks_load_on_executors_without_the_library():
    """Capture every function these tests serialize for executors and check it unpickles without periodburn."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, function):
        payload = original_dumps(serializer, function)
        payloads.append(payload)
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
        yield
    subprocess.run(
        [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )

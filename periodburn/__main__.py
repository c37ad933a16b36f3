"""CLI entry point for ``python -m periodburn`` and ``spark-submit``."""

from periodburn.cli import main

if __name__ == "__main__":
    main()

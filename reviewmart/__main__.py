"""CLI entry point for ``python -m reviewmart`` and ``spark-submit``."""

from reviewmart.cli import main

if __name__ == "__main__":
    main()

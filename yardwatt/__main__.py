"""CLI entry point for ``python -m yardwatt`` and ``spark-submit``."""

from yardwatt.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m forumlake`` and ``spark-submit``."""

from forumlake.cli import main

if __name__ == "__main__":
    main()

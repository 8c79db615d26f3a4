"""CLI entry point for ``python -m placemill`` and ``spark-submit``."""

from placemill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

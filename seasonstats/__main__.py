"""Entry point for ``python -m seasonstats`` and for ``spark-submit``."""

from seasonstats.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

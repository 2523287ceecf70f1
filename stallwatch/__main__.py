"""CLI entry point. Run `python -m stallwatch`, or pass this file to `spark-submit`."""

from stallwatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

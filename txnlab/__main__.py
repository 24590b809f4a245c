"""Command-line entry point: ``python -m txnlab --help``."""

from txnlab.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

"""Command-line entry point for ``python -m tastegrid`` and spark-submit."""

from tastegrid.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m gridcast`` and ``spark-submit``."""

from gridcast.cli import main

if __name__ == "__main__":
    main()

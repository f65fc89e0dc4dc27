"""Entry point for ``python -m wellpanel`` and for ``spark-submit``."""

from wellpanel.cli import main

if __name__ == "__main__":
    main()

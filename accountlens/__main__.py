"""Entry point for ``python -m accountlens`` and for ``spark-submit``."""

from accountlens.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m tilltrip`` and for ``spark-submit``."""

from tilltrip.cli import main

if __name__ == "__main__":
    main()

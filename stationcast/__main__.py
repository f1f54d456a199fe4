"""Entry point for ``python -m stationcast``; this file can also be passed to ``spark-submit``."""

from stationcast.cli import main

if __name__ == "__main__":
    main()

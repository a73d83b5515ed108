"""Run with ``python -m waybill``, or pass this file to ``spark-submit``."""

from waybill.cli import main

if __name__ == "__main__":
    main()

"""Run a job or report with ``python -m erario``, or pass this file to ``spark-submit``."""

from erario.cli import main

main()

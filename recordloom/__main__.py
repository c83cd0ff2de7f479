"""Entry point for ``python -m recordloom JOB ...`` and spark-submit."""

from recordloom.cli import main

main()

"""``python -m recordloom.llm JOB DATA_DIR``"""

from recordloom.cli import main
from recordloom.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})

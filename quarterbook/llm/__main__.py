from quarterbook.cli import main
from quarterbook.jobs import get_all_jobs
from quarterbook.llm import jobs

main(jobs=list(get_all_jobs([jobs]).values()))

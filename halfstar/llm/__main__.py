"""Entry point for running corpus jobs with `python -m halfstar.llm <job> <folder>`."""

from halfstar.cli import get_module_jobs, main
from halfstar.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))

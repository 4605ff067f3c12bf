"""Entry point for corpus jobs: `python -m tramlake.llm <job> <corpus folder> [options]`."""

from tramlake.cli import jobs_of, main
from tramlake.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))

"""Run a corpus job from the command line: ``python -m hearthset.llm JOB INPUT_DIR [options]``."""

from hearthset.cli import discover_jobs, run_command
from hearthset.llm import queries

if __name__ == "__main__":
    run_command(
        "hearthset.llm",
        "Prepare a text corpus for language-model training.",
        discover_jobs(queries),
    )

"""Run a corpus operator from the command line: ``python -m spokewise.llm --help``."""

from spokewise.llm.cli import main

main()

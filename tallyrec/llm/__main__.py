"""Entry point for ``python -m tallyrec.llm`` and ``spark-submit``."""

from tallyrec.llm.cli import main

main()

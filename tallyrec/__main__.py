"""Entry point for ``python -m tallyrec`` and ``spark-submit``."""

from tallyrec.cli import main

main()

"""Entry point for ``python -m hearthset`` and ``spark-submit``."""

from hearthset.cli import main

if __name__ == "__main__":
    main()

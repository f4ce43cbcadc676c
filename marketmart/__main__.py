"""CLI entry point for ``python -m marketmart`` and ``spark-submit``."""

from marketmart.cli import main

if __name__ == "__main__":
    main()

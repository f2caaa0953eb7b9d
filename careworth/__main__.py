"""Entry point for ``python -m careworth`` and ``spark-submit``."""

from careworth.cli import main

if __name__ == "__main__":
    main()

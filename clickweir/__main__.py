"""Entry point for ``python -m clickweir JOB ...``. Also usable as the ``spark-submit`` application file."""

from clickweir.cli import main

if __name__ == "__main__":
    main()

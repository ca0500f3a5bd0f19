"""Run a job with `python -m dealprism`, or by passing this file to spark-submit."""

from dealprism.cli import main

if __name__ == "__main__":
    main()

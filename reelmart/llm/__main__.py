"""Entry point for ``python -m reelmart.llm`` and for ``spark-submit``."""

from functools import partial

from reelmart import cli
from reelmart.llm.queries import QUERIES

main = partial(
    cli.main,
    jobs=QUERIES,
    program="reelmart.llm",
    description="Prepare a corpus for training.",
)

if __name__ == "__main__":
    main()

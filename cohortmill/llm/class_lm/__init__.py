"""A class-based bigram language model (Brown et al., 1992) for scoring texts by perplexity.

`vocabulary` counts words, `exchange` and `tail` assign them to classes, and `model` handles training and scoring.
"""

from cohortmill.llm.class_lm.model import ClassBigramModel, Settings

__all__ = ["ClassBigramModel", "Settings"]

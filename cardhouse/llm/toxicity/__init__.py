"""Clause-level toxicity scoring with a weighted finite-state grammar."""

from cardhouse.llm.toxicity.scoring import ToxicityModel, score_toxicity
from cardhouse.llm.toxicity.training import train_toxicity_model

__all__ = ["ToxicityModel", "score_toxicity", "train_toxicity_model"]

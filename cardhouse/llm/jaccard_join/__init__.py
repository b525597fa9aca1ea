"""An exact similarity join on word shingles, using rarest-first prefix filtering (PPJoin+, Xiao et al., 2008)."""

from cardhouse.llm.jaccard_join.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from cardhouse.llm.jaccard_join.shingle_sets import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]

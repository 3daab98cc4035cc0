"""DataFrame operators: filters, skew-safe joins, ranks, quantiles,
histograms, sampling, rank tests and regression."""

from postlens.operators.describe import describe, unpivot_measures
from postlens.operators.filters import (
    drop_incomplete,
    exclude_deleted_authors,
    exclude_heavy_posters,
    filter_communities,
    filter_year,
    is_active_hour,
    is_working_hour,
    label_by_mean,
    score_tiers,
)
from postlens.operators.histograms import histogram, histogram_2d, kernel_density
from postlens.operators.keyed import attach_group_stats, attach_key_counts, attach_key_stats, join_on_keys
from postlens.operators.profile import table_profile
from postlens.operators.quantiles import approx_quantiles, exact_quantiles
from postlens.operators.ranking import with_rank_offsets
from postlens.operators.ranktest import mann_whitney_u
from postlens.operators.sampling import sample_lowest_hash, split_label

__all__ = [
    "approx_quantiles",
    "attach_group_stats",
    "attach_key_counts",
    "attach_key_stats",
    "describe",
    "drop_incomplete",
    "exact_quantiles",
    "exclude_deleted_authors",
    "exclude_heavy_posters",
    "filter_communities",
    "filter_year",
    "histogram",
    "histogram_2d",
    "is_active_hour",
    "is_working_hour",
    "join_on_keys",
    "kernel_density",
    "label_by_mean",
    "mann_whitney_u",
    "sample_lowest_hash",
    "score_tiers",
    "split_label",
    "table_profile",
    "unpivot_measures",
    "with_rank_offsets",
]

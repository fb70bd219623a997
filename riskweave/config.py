"""Column roles and the default settings of the risk-scoring job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Account key columns of the two logs.
REQUEST_KEY = "request_user"
PROFILE_KEY = "user"
LABEL = "user_status"

# Raw profile categories, the three IP-prefix categories and the three
# categories taken from the request log, in the order the features use them.
PROFILE_CATEGORIES = [
    "user_name",
    "user_profile",
    "user_register_type",
    "user_register_app",
    "user_least_login_app",
    "user_freq_ip",
]
REQUEST_CATEGORIES = ["device_type", "channel", "app_version"]
IP_PREFIX_CATEGORIES = ["user_freq_ip_1", "user_freq_ip_2", "user_freq_ip_3"]

# The twelve category columns of the feature table (encoding order).
CATEGORY_COLUMNS = [
    "user_name",
    "user_profile",
    "user_register_type",
    "user_register_app",
    "user_least_login_app",
    "user_freq_ip",
    "user_freq_ip_1",
    "user_freq_ip_2",
    "user_freq_ip_3",
    "device_type",
    "channel",
    "app_version",
]

# The four count measures that are crossed and summarised per category.
MEASURES = ["user_fans_num", "user_follow_num", "user_post_num", "user_post_like_num"]

# Ratio damping term: a / (b + RATIO_EPS).
RATIO_EPS = 1e-3

# Token used for a missing value when values are turned into text.
NAN_TEXT = "nan"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings of a token-sequence embedding: the length of the vectors, the
    context window, how often a token must occur, and how many rounds and with
    which seed vectors are learned.  ``chunk`` is the length of a sentence.
    """

    size: int = 64
    window: int = 5
    min_count: int = 5
    epochs: int = 5
    seed: int = 1
    chunk: int = 1000


@dataclass(frozen=True)
class TrainingSettings:
    """Boosted-tree settings of the risk model.

    A fold model stops after ``patience`` rounds without a higher held-out
    AUC, or after ``max_rounds``, and keeps its best number of trees.
    Models grow in up to ``parallel_fits`` groups while cores are free, so that small jobs overlap, in tasks of ``task_rows`` rows at least.
    Features are cut into ``max_bins`` bins at quantiles over ``binned_rows`` rows.
    ``feature_share`` and ``subsampling_rate`` are drawn anew for each tree; a
    leaf has a sum of ``p * (1 - p)`` over its rows of ``min_leaf_weight`` at least.
    """

    folds: int = 10
    fold_seed: int = 546789
    max_rounds: int = 120
    patience: int = 100
    step_size: float = 0.08
    max_depth: int = 7
    subsampling_rate: float = 0.9
    feature_share: float = 0.8
    max_bins: int = 32
    binned_rows: int = 20_000
    reg_lambda: float = 0.3
    min_leaf_weight: float = 1.0
    cut: float = 0.4
    target_prior_weight: float = 10.0
    seed: int = 7
    parallel_fits: int = 2
    task_rows: int = 5000


@dataclass(frozen=True)
class FeatureSettings:
    """What the feature table contains."""

    categories: list = field(default_factory=lambda: list(CATEGORY_COLUMNS))
    measures: list = field(default_factory=lambda: list(MEASURES))
    embedding: EmbeddingSettings = field(default_factory=EmbeddingSettings)
    with_embedding: bool = True
    with_group_min_max: bool = False
    with_account_age: bool = False

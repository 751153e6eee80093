"""Parameter grids for the featurization and clustering jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from strandwise.errors import SettingError, require_one_of
from strandwise.functions.settings import (
    BISECTING,
    DISTANCES,
    FEATURE_SET_NAME,
    KMEANS,
    MIXTURE,
    MODELS,
    NO_DISTANCE,
)

# Default experiment settings.
SHINGLE_SIZES = (3, 4, 5)
VOCABULARY_SIZE = 1 << 18
CLUSTER_COUNTS = tuple(range(2, 20))
SEED = 42


@dataclass(frozen=True)
class FeatureSetting:
    """Configuration of one feature set: shingle length, binary or count values, dense or sparse."""

    n: int
    binary: bool = False
    dense: bool = False

    def __post_init__(self):
        if self.n < 1:
            raise SettingError(f"a shingle has at least one character, not {self.n}")

    @property
    def name(self) -> str:
        """The file name of the set, like ``df_3-shingles_sparse-count-vectors.parquet``."""
        storage = "dense" if self.dense else "sparse"
        return FEATURE_SET_NAME % (
            self.n,
            storage,
            "binary" if self.binary else "count",
        )

    def path(self, folder: str) -> str:
        """Return the feature set's path under ``folder``."""
        return f"{folder.rstrip('/')}/{self.name}"


def feature_grid(
    shingle_sizes: Sequence[int] = SHINGLE_SIZES,
    binary_flags: Sequence[bool] = (True, False),
    dense_flags: Sequence[bool] = (False,),
) -> tuple[FeatureSetting, ...]:
    """Return every distinct combination of the three lists (six sparse feature sets by default)."""
    combinations = product(shingle_sizes, binary_flags, dense_flags)
    return tuple(
        dict.fromkeys(FeatureSetting(*combination) for combination in combinations)
    )


DEFAULT_FEATURES = feature_grid()


@dataclass(frozen=True)
class Trial:
    """One model to fit and score on one feature set."""

    in_file: str
    distance: str
    k: int
    model: str = KMEANS
    seed: int = SEED

    def __post_init__(self):
        require_one_of("model", self.model, MODELS)
        allowed_distances = (NO_DISTANCE,) if self.model == MIXTURE else DISTANCES
        require_one_of("distance", self.distance, allowed_distances)
        if self.k < 2:
            raise SettingError(f"k must be at least 2, not {self.k}")


@dataclass(frozen=True)
class TrialGrid:
    """Every combination of feature set, distance, k and model (432 trials by default).

    Names are validated on construction, so a typo fails fast instead of hours into a run.
    """

    features: Sequence[FeatureSetting] = DEFAULT_FEATURES
    distances: Sequence[str] = DISTANCES
    ks: Sequence[int] = CLUSTER_COUNTS
    models: Sequence[str] = (KMEANS, BISECTING)
    seed: int = SEED

    def __post_init__(self):
        for distance in self.distances:
            require_one_of("distance", distance, DISTANCES)
        self.trials_on("")

    def trials_on(self, in_file: str) -> list[Trial]:
        """Return a feature set's distinct trials. Mixtures ignore distance and appear once per k."""
        trials = (
            Trial(
                in_file,
                NO_DISTANCE if model == MIXTURE else distance,
                k,
                model,
                self.seed,
            )
            for distance, k, model in product(self.distances, self.ks, self.models)
        )
        return list(dict.fromkeys(trials))

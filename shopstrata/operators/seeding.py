"""Distance-weighted sampling of all points, for many K-Means initializations in one pass.

This is the sampling round of k-means|| (Bahmani et al., 2012). Each point gets an exponential
random key divided by its weight and squared distance, and the smallest keys are selected
(Efraimidis and Spirakis, 2006). No total weight is needed, and each task emits only its top N.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from shopstrata.operators import lloyd
from shopstrata.operators.ranking import top_n_per_group


def sample_seed_points(
    points: DataFrame,
    features: Sequence[str],
    models: Mapping[int, tuple[str, np.ndarray]],
    sample_size: int,
    seed: Sequence[int],
) -> dict[int, np.ndarray]:
    """Sample up to ``sample_size`` points from each model's group, excluding its centroids.

    A model without centroids samples by weight alone. The sample depends on the points and the
    seed, not on how the points are partitioned.
    """
    by_group = lloyd.models_by_group(models)
    cols = ["wait", *features]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoirs = defaultdict(lambda: np.empty((len(cols), 0)))
        for group, rows in lloyd.split_batches_by_group(batches):
            coords = lloyd.extract_coordinates(rows, features)
            weights = rows["weight"].to_numpy()
            for stream, (model, centroids) in enumerate(by_group[group].items()):
                costs = weights * lloyd.min_squared_distances(coords, centroids)
                exponentials = lloyd.draw_exponentials(
                    rows["hash"].to_numpy()[costs > 0], stream
                )
                candidates = np.vstack(
                    [exponentials / costs[costs > 0], coords[:, costs > 0]]
                )
                candidates = np.hstack([reservoirs[model], candidates])
                reservoirs[model] = candidates[:, candidates[0].argsort()[:sample_size]]
        if reservoirs:
            ids = np.repeat(
                list(reservoirs), [samples.shape[1] for samples in reservoirs.values()]
            )
            yield pa.record_batch(
                [ids, *np.hstack(list(reservoirs.values()))], ["model", *cols]
            )

    hashed = points.withColumn("hash", xxhash64(*map(lit, seed), *features))
    sampled = hashed.mapInArrow(
        sample, "model long, " + ", ".join(f"{c} double" for c in cols)
    )
    selected = top_n_per_group(sampled, ["model"], cols, sample_size, "place")
    by_model = {model: [] for model in models}
    for model, _, *point in sorted(
        selected.select("model", "place", *features).collect()
    ):
        by_model[model].append(point)
    return {
        model: np.reshape(samples, (-1, len(features)))
        for model, samples in by_model.items()
    }

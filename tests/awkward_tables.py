"""Small test tables in which nearly every row is an edge case.

All data is synthetic, and the malformed lines and vectors are intentional.
"""

from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from strandwise.plans.grids import DEFAULT_FEATURES, FeatureSetting
from tests.building import make_change, compressed, dense, make_result, sparse

TERMS = ["WWW", "ACD", "CDA", "CDE", "DAC", "a😀b", "b\nc", "  A"]
WIDTH = len(TERMS)
SEQUENCES = [
    *[
        "ACDACD",
        "ACDACD",
        "ACDE",
        "WWWWW",
        "WWWY",
        "KLM",
        "AC",
        "A",
        "",
        None,
        "   ACD  ACD",
    ],
    *["a😀b\nc", "😀😀😀😀😀😀", "￮￮￮￮￮￮", "éée", "acdACD"],
    *[
        "A|C:D\0\0\0",
        "W" * 3000 + "ACD" * 700,
        'ACD"\t\r\nACD',
        "CDECDECDEWWW",
        "DACDACWWW",
    ],
]
COUNTS = FeatureSetting(3).path("/data")
PRESENCE = FeatureSetting(3, True).path("/data")
NARROW = FeatureSetting(1, dense=True).path("/data")
VECTOR = pa.struct(
    {
        "type": pa.int8(),
        "size": pa.int32(),
        "indices": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
)
MALFORMED = [
    sparse(WIDTH, [1, 1], [1.0, 2.0]),
    sparse(WIDTH, [2, 1], [1.0, 2.0]),
    sparse(WIDTH, [-1, 1], [1.0, 2.0]),
    sparse(WIDTH, [-2], [1.0]),
    sparse(WIDTH, [WIDTH], [1.0]),
    sparse(WIDTH, [None, 1], [1.0, 2.0]),
    sparse(WIDTH, [0, 1], [1.0]),
    sparse(WIDTH, [0, 1], [1.0, None]),
    sparse(WIDTH, [0], [nan]),
    sparse(WIDTH, [0, 1], [1.0, -inf]),
    sparse(WIDTH, None, [1.0]),
    sparse(WIDTH, [0], None),
    sparse(None, [0], [1.0]),
    sparse(0, [], []),
    dense([inf] + [1.0] * (WIDTH - 1)),
    dense([1.0] * WIDTH) | {"type": 2},
    dense([1.0] * WIDTH) | {"type": None},
]
ZERO = [sparse(WIDTH, [], []), sparse(WIDTH, [3], [0.0]), dense([-0.0] * WIDTH)]
EXPORTS = {
    "plain.tab": [
        "Entry\tEntry name\tSequence",
        *[
            "P1\tONE\tACDACD",
            "P1\tONE\tACDACD",
            "P2\t\t",
            ' P3 \t"quoted\t a😀bc "',
            "",
            "\r",
        ],
        *[
            "Entry\tEntry name\tSequence\r",
            "P4\tSHORT",
            "P5\tA\tB\tC",
            "\tNONE\tACD",
            "\t\t",
        ],
    ],
    "other order + 100%.tab.gz": [
        "Sequence\tMass\tEntry\tEntry name\r",
        *["WWWWWACD\t1\tQ1\tTWO\r", "KLM\t\tQ2\t\r", "AC\t2\tQ3\tTHREE", "\r"],
    ],
    "downloads/_résumé*.bz2": ["Entry name\tEntry\tSequence", "X\tR1\tCDECDE", ""],
    "twice.tab": ["Entry\tEntry\tEntry name\tSequence", "A\tB\tC\tD"],
    "lower.tab.gz": ["entry\tEntry name\tSequence", "A\tB\tC", ""],
    "marked.tab": ["\ufeffEntry\tEntry name\tSequence", "A\tB\tC"],
    "bare.tab": ["Entry\tEntry name\tSequence"],
    "blank header.tab": ["", "Entry\tEntry name\tSequence", "A\tB\tC"],
}
CHANGES = [
    make_change(1, "p00", "WWWWACD", 1),
    make_change(2, "p00", "CDECDE", 1),
    make_change(3, "p01", "ACDACD", 2.5, withdrawn=True),
    make_change(4, "p02", None, 23.99, delay=24),
    make_change(5, "new", "ACDWWW", 24, delay=24.01),
    make_change(6, "new", None, 30, withdrawn=True),
    make_change(7, "new", "a😀b\ncKLM", 200),
    make_change(8, "new", "DACDAC", 100, delay=900),
    make_change(9, "unknown", "ACD", 5, withdrawn=True),
    make_change(10, "unknown", "WWW", 4, delay=700),
    make_change(11, "p03", "KLMKLM", 300),
    make_change(12, "p08", "CDACDA", 301),
    make_change(13, "p04", "WWW", 10, withdrawn=True),
    make_change(14, "p04", "WWWW", 500),
]


def write_awkward_tables(folder: Path) -> None:
    organisms = [
        "mouse",
        None,
        "",
        "Mouse",
        "mouse",
        "a/b=c%",
        "mouse",
        "short",
        "short",
        "short",
    ]
    tables = {
        "proteins": pa.table(
            {
                "entry": [f"p{i:02d}" for i in range(len(SEQUENCES))],
                "entry_name": [
                    None if i % 4 == 0 else "NAME" for i in range(len(SEQUENCES))
                ],
                "sequence": SEQUENCES,
                "organism": organisms + ["mouse", None] * 5 + ["mouse"],
            }
        ),
        "documents": pa.table(
            {
                "doc_id": range(len(SEQUENCES)),
                "text": SEQUENCES,
                "source": SEQUENCES[::-1],
            }
        ),
        "export_lines": _to_arrow_table(
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in EXPORTS.items()
            for line_no, line in reversed(list(enumerate(lines, 1)))
        ),
        "protein_changes": _to_arrow_table(CHANGES + CHANGES[::3]),
        "saved_vocabulary": _to_arrow_table(
            (
                {"term": term, "term_index": i, "term_count": 9}
                for i, term in enumerate(TERMS)
            ),
            term_index=pa.int32(),
        ),
        "family_labels": _to_arrow_table(
            {"entry": f"e{i:02d}", "family_id": family}
            for i, family in enumerate([5] + [7, None, 2**40, -1, 7, 2**40, 7] * 3)
        ),
        "feature_vectors": _to_arrow_table(_feature_vectors(), features=VECTOR),
        "saved_centres": _to_arrow_table(_centres(), centre=VECTOR, cluster=pa.int32()),
        "saved_trees": _to_arrow_table(_trees(), centre=VECTOR, cluster=pa.int32()),
        "saved_mixtures": _to_arrow_table(_mixtures(), cluster=pa.int32()),
        "experiment_plans": _to_arrow_table(
            _plans(), shingle_sizes=pa.list_(pa.int32()), ks=pa.list_(pa.int32())
        ),
        "trial_results": _to_arrow_table(_results()),
        "legacy_results": _to_arrow_table(_legacy_results()),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _to_arrow_table(rows, **types) -> pa.Table:
    rows = list(rows)
    return pa.table(
        {name: pa.array([r[name] for r in rows], types.get(name)) for name in rows[0]}
    )


def _feature_vectors():
    rng = np.random.default_rng(1)
    for in_file in [setting.path("/data") for setting in DEFAULT_FEATURES] + [NARROW]:
        points = rng.integers(0, 4, (24, WIDTH)) * [1.0, 1, 1, -1, 0.5, 1, 0, 0]
        points[:, 5] += 1
        points[3], points[4], points[5, 0] = points[2], 3 * points[2], 20_000
        vectors = [
            compressed(p) if i % 4 else dense(p) | {"size": 3}
            for i, p in enumerate(points)
        ]
        vectors += [
            sparse(WIDTH, [0, 5, 6], [0.0, 2.0, 0.0]),
            sparse(WIDTH, [6], [5.0]),
        ]
        for i, vector in enumerate([*vectors, None, *ZERO, *MALFORMED]):
            name = None if i % 2 else f"N{i}"
            yield {
                "entry": f"e{i:02d}",
                "entry_name": name,
                "in_file": in_file,
                "features": vector,
            }
    for i, vector in enumerate([None, MALFORMED[0]]):
        yield {
            "entry": f"e{i:02d}",
            "entry_name": None,
            "in_file": "/broken",
            "features": vector,
        }


def _make_centre(seed: int) -> dict:
    values = np.random.default_rng(seed).uniform(0, 3, WIDTH) * [
        1,
        1,
        1,
        -1,
        1,
        1,
        0,
        0,
    ]
    return compressed(values) if seed % 2 else dense(values)


def _centres():
    models = [
        (
            COUNTS,
            "cosine",
            [_make_centre(1), _make_centre(2), _make_centre(1), _make_centre(3)],
        ),
        (
            COUNTS,
            "euclidean",
            [_make_centre(4), dense([-1e6] * WIDTH), _make_centre(5), _make_centre(5)],
        ),
        (PRESENCE, "euclidean", [_make_centre(6), dense([-1e6] * WIDTH)]),
        (NARROW, "cosine", [_make_centre(7)]),
        ("/broken", "euclidean", [_make_centre(8), _make_centre(9)]),
    ]
    for model_id, (in_file, distance, centres) in enumerate(models, 2**33):
        model = {"model_id": model_id, "in_file": in_file, "distance": distance}
        yield from (
            model | {"cluster": i, "centre": centre} for i, centre in enumerate(centres)
        )


def _trees():
    trees = [
        (COUNTS, "cosine", {1: None, 2: 0, 3: None, 6: None, 7: 3, 12: 1, 13: None}),
        (PRESENCE, "euclidean", {1: None, 2: None, 3: 2, 4: 0, 5: 1}),
        (NARROW, "euclidean", {1: 0}),
        ("/broken", "cosine", {1: None, 2: 0, 3: 1}),
    ]
    for model_id, (in_file, distance, nodes) in enumerate(trees, 2**33):
        model = {"model_id": model_id, "in_file": in_file, "distance": distance}
        for node, cluster in nodes.items():
            centre = _make_centre(4 if node == 5 else node)
            yield model | {"node": node, "cluster": cluster, "centre": centre}


def _mixtures():
    covariance = (np.eye(WIDTH) + 0.25).ravel().tolist()
    models = [
        (NARROW, [0.0, 1.0, 1.0, -900.0]),
        (NARROW, [1.0]),
        ("/broken", [0.0, 1.0]),
    ]
    for model_id, (in_file, means) in enumerate(models):
        for cluster, mean in enumerate(means):
            component = {
                "cluster": cluster,
                "weight": 1 / len(means),
                "mean": [mean] * WIDTH,
            }
            yield {
                "model_id": model_id,
                "in_file": in_file,
                **component,
                "covariance": covariance,
            }


def _plans():
    plan = {
        "data_root": "/data",
        "shingle_sizes": [3, 3, None, 0],
        "binary_flags": [False, True, None],
        "dense_flags": [False],
        "distances": ["cosine", "euclidean", "Cosine", "N/A", None],
        "ks": [2, 3, 3, 1, 5, None],
        "models": ["KMeans", "GaussianMixture", "kmeans ", None],
    }
    variants = [
        {},
        {"data_root": "/r7/%s/"},
        {"ks": []},
        {"models": None},
        {"distances": [None]},
    ]
    return [
        {"run_id": run_id} | plan | variant
        for run_id, variant in enumerate(variants, 1)
    ]


def _results() -> list[dict]:
    failed = {
        "min_cluster_size": None,
        "max_cluster_size": None,
        "mean_cluster_size": None,
    }
    mixture = {
        "model": "GaussianMixture",
        "distance": "N/A",
        "has_distance_cost": False,
    }
    ambiguous_path = (
        "/4-shingles/sparse/binary-vectors/v2_15-shingles_7-shingles_dense.parquet"
    )
    metrics_by_k = zip(
        range(2, 7), [0.5, 0.7, 0.7, 0.0, -0.0], [100, 60, 30, 27, 25.0], strict=True
    )
    rows = [
        *(make_result(1, 120 + k, k, score, cost) for k, score, cost in metrics_by_k),
        make_result(1, 10, 9, nan, 24.0),
        make_result(1, 11, 3, 0.1, 70.0),
        make_result(1, 12, 3, 0.7, model="BisectingKMeans", min_cluster_size=5),
        make_result(1, 13, 2, 0.99, model="BisectingKMeans", min_cluster_size=4),
        make_result(
            1, 14, 4, 0.98, inf, model="BisectingKMeans", mean_cluster_size=nan
        ),
        make_result(1, 15, 2, 0.6, in_file=PRESENCE),
        make_result(1, 16, 3, 0.7, in_file=PRESENCE),
        *(
            make_result(1, minute, 5, None, None, in_file=PRESENCE, **failed)
            for minute in (17, 18)
        ),
        make_result(1, 19, 2, 0.2, 0.0, **mixture),
        make_result(2, 122, 2, 0.5),
        make_result(2, 5, 3, inf),
        make_result(2, 6, 4, -inf, nan),
        make_result(2, 7, 2, 0.3, in_file=ambiguous_path),
        make_result(2, 8, 2, 0.3, in_file=' hand "made",\\ résumé\r\n.parquet '),
        make_result(2, 9, 2, 0.3, in_file="", distance=""),
        make_result(3, 500, 2, None, None, **failed),
    ]
    return rows + rows[::2]


def _legacy_results():
    class_repr = "<class 'pyspark.ml.clustering.{}'>"
    models = [
        class_repr.format("KMeans"),
        class_repr.format("BisectingKMeans"),
        "KMeans",
        "other",
    ]
    timestamps = [
        "20250309-023000",
        "20250230-000000",
        "20250101-240000",
        "2025011-000000",
    ]
    file_names = [f"results-{time}.parquet" for time in timestamps] + [
        "x/results-20250101-000000.parquet"
    ]
    for row in _results():
        minute = row["finished_at"].minute
        yield {
            name: value for name, value in row.items() if name in list(row)[2:-2]
        } | {
            "run_id": row["run_id"],
            "results_file": file_names[minute % len(file_names)],
            "model": (
                models[minute % len(models)]
                if row["has_distance_cost"]
                else row["model"]
            ),
            "has_log_likelihoodlog_likelihood": not row["has_distance_cost"],
            "_12": -1e-300 * minute,
        }

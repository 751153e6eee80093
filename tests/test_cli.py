"""End-to-end CLI tests, from a synthetic export file to a ranked CSV."""

import numpy as np
import pytest

from strandwise.cli import main


@pytest.fixture
def export(tmp_path) -> str:
    rng = np.random.default_rng(0)
    alphabets = [list("ACDE"), list("KLMN"), list("STVW")] * 15
    lines = [
        f"P{i}\tNAME\t{''.join(rng.choice(alphabet, 120))}"
        for i, alphabet in enumerate(alphabets)
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "export.tab").write_text(
        "\n".join(["Entry\tEntry name\tSequence", *lines])
    )
    return str(input_dir)


def test_featurize_cluster_summarize_finds_three_clusters(
    spark, export, tmp_path, capsys
):
    data_dir = f"{tmp_path}/data"
    main(["featurize", export, data_dir, "--shingles", "2"], spark)
    main(
        [
            "cluster",
            data_dir,
            "--shingles",
            "2",
            "--ks",
            "2",
            "3",
            "4",
            "--models",
            "KMeans",
        ],
        spark,
    )
    main(["summarize", f"{data_dir}/results-*.parquet", f"{tmp_path}/csv"], spark)
    ranked = spark.read.csv(f"{tmp_path}/csv", header=True).collect()

    assert len(ranked) == 12 and (ranked[0].trial_rank, ranked[0].k) == ("1", "3")
    assert "df_2-shingles_sparse-count-vectors.parquet" in capsys.readouterr().out


def test_choose_k_and_ingest(spark, export, tmp_path, capsys):
    main(
        ["choose-k", export, f"{tmp_path}/a", "--shingles", "2", "--ks", "2", "3", "4"],
        spark,
    )
    (selected_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "true" in line
    )
    assert [field.strip() for field in selected_line.split("|")][1:4] == [
        "2",
        "3",
        "45",
    ]

    main(["ingest", export, f"{tmp_path}/b"], spark)
    assert spark.read.parquet(f"{tmp_path}/b/sequences").count() == 45


def test_invalid_setting_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["cluster", str(tmp_path), "--ks", "1"], spark)
    assert "k must be at least 2" in capsys.readouterr().err

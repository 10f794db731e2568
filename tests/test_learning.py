"""Test the ML models against brute-force references, synthetic ground truth and holdout data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cogledger.learning import cell_search, forecast, neighbours, next_research, recipes
from cogledger.learning.evaluation import read_metrics
from cogledger.learning.launches import predict_launches
from cogledger.learning.neighbours import similar_forces
from cogledger.learning.playstyles import cluster_playstyles
from cogledger.learning.profiles import build_profiles as profiles_of
from cogledger.learning.sparse_gram import SparseGram
from cogledger.operators import sizing
from cogledger.plans.inputs import read_latest_facts
from cogledger.plans.learning import queries
from cogledger.plans.statements import load_statement
from cogledger.session import ensure_shared_folder
from tests.support import fact, facts, run_sql, tuples, write_tables

FORCE_KEY = ["game_name", "force"]


def reference_profiles(data_dir):
    final_readings = run_sql(load_statement("final_readings"), data_dir).to_pandas()
    produced = final_readings.query(
        "data_type == 'SOLID' and data_subtype == 'INPUT' and amount > 0"
    )
    amounts = produced.pivot_table("amount", FORCE_KEY, "data_name", fill_value=0)
    return amounts.div(amounts.sum(axis=1), axis=0)


def best_k_means_cost(points, clusters, runs):
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < clusters:
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        for _ in range(40):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_dists.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


def assert_neighbours(neighbours_df, profiles, tolerance):
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    games = profiles.index.get_level_values("game_name")
    matches_by_force = dict(
        list(neighbours_df.toPandas().sort_values("place").groupby(FORCE_KEY))
    )
    for i, force in enumerate(profiles.index):
        similarities = unit_vectors @ unit_vectors[i]
        exact_top_k = np.sort(similarities[games != force[0]])[::-1][:5]
        matches = matches_by_force.pop(force)
        match_indices = profiles.index.get_indexer(
            list(zip(matches.other_game, matches.other_force))
        )
        assert list(matches.place) == list(range(1, len(exact_top_k) + 1))
        assert len(set(match_indices)) == len(exact_top_k) and force[0] not in set(
            matches.other_game
        )
        assert matches.similarity.to_numpy() == pytest.approx(
            similarities[match_indices]
        )
        assert matches.similarity.is_monotonic_decreasing
        assert (matches.similarity >= exact_top_k - tolerance - 1e-9).all()
    assert not matches_by_force


def assert_styles(assignments, profiles):
    assignments = assignments.toPandas().set_index(FORCE_KEY).loc[profiles.index]
    centroids = profiles.groupby(assignments["style"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dists = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments["style"])
    ]
    assert set(assignments["style"]) <= set(range(8))
    assert list(assignments["names"]) == list((profiles > 0).sum(axis=1))
    assert assignments["distance"].to_numpy() == pytest.approx(assigned_dists, abs=1e-9)
    assert (assigned_dists <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assignments["style"].groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    )
    return (assigned_dists**2).sum()


@pytest.mark.parametrize("cell_size", [40, 256])
def test_approximate_neighbours_are_within_tolerance(
    spark, large_sample_dir, cell_size
):
    neighbours_df = similar_forces(
        read_latest_facts(spark, large_sample_dir), cell_size=cell_size
    )
    assert_neighbours(
        neighbours_df, reference_profiles(large_sample_dir), tolerance=0.02
    )


@pytest.mark.usefixtures("tight_limits")
def test_neighbours_are_exact_with_zero_tolerance(spark, odd_dir):
    neighbours_df = similar_forces(
        read_latest_facts(spark, odd_dir), tolerance=0, cell_size=3
    )
    assert_neighbours(neighbours_df, reference_profiles(odd_dir), tolerance=0)


def test_cell_larger_than_tile_size_is_fully_searched(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(cell_search, "_TILE", 3)
    neighbours_df = queries.similar_forces(spark, sample_dir)
    assert_neighbours(neighbours_df, reference_profiles(sample_dir), tolerance=0)


def test_duplicate_profiles_fall_back_to_zero_similarity_neighbours(spark):
    duplicates = [
        fact("SOLID/INPUT", "cog", "5", force=f"f{n}", game="big") for n in range(30)
    ]
    disjoint = [
        fact("SOLID/INPUT", f"item{n}", "1", game=f"small{n}") for n in range(3)
    ]
    result = similar_forces(facts(spark, duplicates + disjoint), cell_size=4)
    result = tuples(result, "game_name", "similarity")
    assert result == [("big", 0.0)] * 90 + [
        (f"small{n}", 0.0) for n in range(3) for _ in range(5)
    ]


def test_neighbour_search_scales_linearly_with_force_count(spark, monkeypatch):
    join_row_counts = []
    original_search = neighbours._search

    def counting_lookup(*args, **kwargs):
        joined_df = sizing.lookup(*args, **kwargs)
        join_row_counts[-1] += joined_df.count()
        return joined_df

    def counting_search(query_df, candidate_df, top_k):
        join_row_counts[-1] += query_df.count()
        return original_search(query_df, candidate_df, top_k)

    monkeypatch.setattr(neighbours, "lookup", counting_lookup)
    monkeypatch.setattr(neighbours, "_search", counting_search)
    base_df = facts(
        spark, [fact("SOLID/INPUT", name, "1") for name in ("cog", "rod", "lens")]
    )
    amount = (F.pmod(F.xxhash64("game_name", "data_name"), F.lit(1000)) + 1).cast(
        "string"
    )
    for n_forces in (4000, 64_000):
        games = F.explode(F.sequence(F.lit(1), F.lit(n_forces)).cast("array<string>"))
        join_row_counts.append(0)
        neighbours_df = similar_forces(
            base_df.withColumn("game_name", games).withColumn("value", amount)
        )
        assert neighbours_df.count() == 5 * n_forces
    assert join_row_counts[1] <= 1.25 * 16 * join_row_counts[0]


def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(spark, large_sample_dir):
    profiles = reference_profiles(large_sample_dir)
    cost = assert_styles(queries.playstyle_clusters(spark, large_sample_dir), profiles)
    assert cost <= 1.25 * best_k_means_cost(profiles.to_numpy(), clusters=8, runs=10)


def test_clustering_handles_high_dimensional_profiles(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        fact(
            "SOLID/INPUT",
            f"item-{force % 8}-{item}",
            str(rng.randint(90, 110)),
            game=str(force),
        )
        for force in range(240)
        for item in range(52)
    ]
    data_dir = write_tables(tmp_path, raw_data=rows)
    profiles = reference_profiles(data_dir)
    clusters_df = queries.playstyle_clusters(spark, data_dir)
    assert assert_styles(clusters_df, profiles) <= 1.25 * best_k_means_cost(
        profiles.to_numpy(), 8, 10
    )
    assert (
        len(
            {
                (int(game) % 8, style)
                for game, style in tuples(clusters_df, "game_name", "style")
            }
        )
        == 8
    )


def test_profile_normalisation_does_not_overflow(spark):
    amounts = {"a": "1.5e308", "b": "1.5e308", "c": "1e308"}
    facts_df = facts(spark, [fact("SOLID/INPUT", *pair) for pair in amounts.items()])
    assert profiles_of(facts_df).first().shares == pytest.approx([0.375, 0.375, 0.25])


def test_clustering_handles_edge_case_profiles(spark, odd_dir):
    assert_styles(
        queries.playstyle_clusters(spark, odd_dir), reference_profiles(odd_dir)
    )


def test_clustering_is_scale_invariant(spark):
    rows = [
        fact("SOLID/INPUT", name, str(amount * scale), force=str(scale))
        for scale in (0.1, 1, 7)
        for name, amount in [("a", 1), ("b", 2), ("c", 3)]
    ]
    assert len(set(tuples(cluster_playstyles(facts(spark, rows)), "style"))) == 1


def test_launch_prediction_meets_auc_threshold_and_is_calibrated(
    spark, large_sample_dir
):
    predictions, metrics = predict_launches(read_latest_facts(spark, large_sample_dir))
    scores = predictions.toPandas()
    positives, negatives = (
        scores.probability[scores.launched == x].to_numpy() for x in (True, False)
    )
    auc = (positives[:, None] > negatives).mean()
    assert auc >= 0.7
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert scores.probability.mean() == pytest.approx(scores.launched.mean(), abs=0.05)


def test_launch_prediction_does_not_leak_labels_or_future_data(spark):
    rows = [fact("SOLID/INPUT", "cog", str(n * n), game=f"g{n}") for n in range(30)]
    rows += [
        fact("LAUNCHED/OUTPUT", "probe", "1", 900_000, game=f"g{n}")
        for n in range(15, 30)
    ]
    extra_rows = [
        fact("LAUNCHED/None", "probe", "2k", game="g3"),
        fact("SOLID/INPUT", "cog", "9999", 216_060, game="g3"),
    ]
    before, after = (
        predict_launches(facts(spark, input_rows))
        .predictions.where("game_name = 'g3'")
        .first()
        for input_rows in (rows, rows + extra_rows)
    )
    assert (before.launched, after.launched) == (False, True)
    assert after.probability == pytest.approx(before.probability)


def test_launch_labels_match_reference_sql_on_edge_cases(spark, odd_dir):
    labels_sql = f"""
        SELECT game_name, force, count(*) FILTER (data_type = 'LAUNCHED' AND amount > 0) > 0
        FROM ({load_statement("latest_amounts")})
        GROUP BY ALL HAVING bool_or(data_type = 'SOLID' AND ig_tick <= 216000)"""
    predictions = queries.launch_prediction(spark, odd_dir)
    expected = sorted(zip(*run_sql(labels_sql, odd_dir).to_pydict().values()))
    assert tuples(predictions, *FORCE_KEY, "launched") == expected
    assert all(
        0 <= probability <= 1 for (probability,) in tuples(predictions, "probability")
    )


def test_launch_probability_defaults_to_half_for_single_game(spark):
    predictions, metrics = predict_launches(
        facts(spark, [fact("SOLID/RECIPE", "cog", None)])
    )
    assert tuples(predictions) == [("alpha", "player", False, 0.5)]
    assert metrics == {"area_under_roc": None}


def test_forecast_halves_naive_baseline_error(spark, sample_dir):
    predictions, metrics = forecast.backtest(read_latest_facts(spark, sample_dir))
    rows = predictions.toPandas()
    model_error, baseline_error = (
        ((rows[column] - rows.actual).abs() / rows.actual.abs().clip(lower=1)).median()
        for column in ("forecast", "previous")
    )
    assert model_error <= baseline_error / 2
    assert list(metrics.values()) == pytest.approx(
        [model_error, baseline_error], rel=0.02
    )


def test_forecast_ignores_corrupt_and_holdout_readings(spark):
    series = {
        "glitch": ["10", "20", "nan", "40", "12345"],
        "short": ["1", "2", "3", None],
        "four": ["0", "2", "4", "0"],
    }
    rows = [
        fact("FLUID/INPUT", name, value, 60 * second)
        for name, values in series.items()
        for second, value in enumerate(values)
    ]
    predictions = forecast.backtest(facts(spark, rows * 2)).predictions
    assert tuples(
        predictions, "data_name", "ig_tick", "previous", "actual", "forecast"
    ) == [
        ("four", 180, 4, 0, 6),
        ("glitch", 240, 40, 12345, 50),
    ]


def brute_force_recommendations(data_dir):
    steps = (
        run_sql(load_statement("research_timeline"), data_dir)
        .to_pandas()
        .sort_values("step_no")
    )
    edges = run_sql(load_statement("edges"), data_dir).to_pandas()
    is_holdout = (steps.step_no > 1) & (
        steps.step_no == steps.groupby(FORCE_KEY).step_no.transform("max")
    )
    train = steps[~is_holdout]
    completion_counts = train.research.value_counts()
    transition_counts = train.groupby(["prev_research", "research"]).size().to_dict()
    candidates = {*completion_counts.index, *edges.research, *edges.prerequisite}
    rows, baseline_hits = [], 0
    for holdout in steps[is_holdout].itertuples():
        history = train[
            (train.game_name == holdout.game_name) & (train.force == holdout.force)
        ]
        completed, tech_tree = (
            set(history.research),
            edges[edges.game_name == holdout.game_name],
        )
        locked = set(tech_tree.research[~tech_tree.prerequisite.isin(completed)])
        available = {*tech_tree.research, *tech_tree.prerequisite} - locked
        ranked = sorted(
            (
                research not in completion_counts,
                research not in available,
                -transition_counts.get((holdout.prev_research, research), 0),
                -completion_counts.get(research, 0),
                research,
            )
            for research in candidates - completed
        )
        top_k = ([entry[-1] for entry in ranked] + [None] * 3)[:3]
        rows.append(
            (
                holdout.game_name,
                holdout.force,
                holdout.research,
                *top_k,
                holdout.research in top_k,
            )
        )
        popular = sorted(
            set(completion_counts.index) - completed,
            key=lambda r: (-completion_counts[r], r),
        )
        baseline_hits += holdout.research in popular[:3]
    return sorted(rows), baseline_hits / len(rows)


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, sample_dir
):
    predictions, metrics = next_research.backtest(read_latest_facts(spark, sample_dir))
    expected, baseline_hit_rate = brute_force_recommendations(sample_dir)
    assert tuples(predictions) == expected
    assert metrics["hit_rate_of_most_finished"] == pytest.approx(baseline_hit_rate)
    assert metrics["hit_rate"] == pytest.approx(np.mean([row[-1] for row in expected]))
    assert metrics["hit_rate"] > baseline_hit_rate


@pytest.mark.usefixtures("tight_limits")
def test_recommendations_match_brute_force_on_edge_cases(spark, odd_dir):
    predictions = queries.next_research_recommendation(spark, odd_dir)
    assert tuples(predictions) == brute_force_recommendations(odd_dir)[0]


def test_holdout_research_is_excluded_from_training(spark):
    rows = [fact("RESEARCH/COMPLETED", "RESEARCH", name) for name in "ab"]
    predictions = next_research.backtest(facts(spark, rows)).predictions
    assert tuples(predictions) == [("alpha", "player", "b", None, None, None, False)]


def simulate_games(recipes_by_product, games, n_snapshots):
    """Generate cumulative counter facts from the given recipes, with random extra consumption."""
    rng, rows = random.Random(0), []
    for game in games:
        totals = {
            (subtype, item): 0.0
            for subtype in ("INPUT", "OUTPUT")
            for item in recipes_by_product
        }
        for minute in range(n_snapshots):
            for product, ingredients in recipes_by_product.items():
                produced = rng.randint(1, 100)
                totals["INPUT", product] += produced
                totals["OUTPUT", product] += rng.choice(
                    [0.01, 0.01, rng.uniform(0, 80)]
                )
                for ingredient, quantity in ingredients.items():
                    totals["OUTPUT", ingredient] += quantity * produced
            for (subtype, item), total in totals.items():
                # Inject synthetic corrupt values into about 1% of readings.
                value = (
                    rng.choice(["nan", None, "1e9"])
                    if rng.random() < 0.01
                    else str(total)
                )
                rows.append(
                    fact(f"SOLID/{subtype}", item, value, 3600 * minute, game=str(game))
                )
    return rows


def test_recovers_known_recipes_despite_duplicate_and_unrelated_rows(
    spark, monkeypatch
):
    base_recipes = {
        "plate": {"ore": 2},
        "cog": {"plate": 3, "ore": 1},
        "lens": {"cog": 1},
        "ore": {},
    }
    base_recipes["wire"], mod_recipes = {"plate": 0.25}, {
        "gem": {"dust": 5},
        "dust": {},
    }
    df = facts(
        spark,
        simulate_games(base_recipes, range(40), 20)
        + simulate_games(mod_recipes, ["modded"], 30),
    )

    def infer_quantities(facts_df):
        rows = tuples(
            recipes.infer_recipes(facts_df), "product", "ingredient", "quantity"
        )
        return {
            (product, ingredient): quantity for product, ingredient, quantity in rows
        }

    all_recipes = (base_recipes | mod_recipes).items()
    actual = infer_quantities(df)
    expected = {
        (product, ingredient): n
        for product, recipe in all_recipes
        for ingredient, n in recipe.items()
    }
    assert actual == pytest.approx(expected, rel=0.02)

    unrelated_df = facts(spark, [fact("SOLID/INPUT", "sand", "1", game="other")])
    unrelated_df = unrelated_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(2_000_000)))
    )
    monkeypatch.setattr(recipes, "_INTERVALS_PER_LOT", 100)
    assert infer_quantities(
        df.union(df).union(unrelated_df.drop("copy"))
    ) == pytest.approx(actual)


def test_gram_matrix_stays_sparse_with_many_mods_and_matches_dense_solution():
    rng = np.random.default_rng(0)
    n_rows = 4000
    n_features = 1002
    mod_ids = np.arange(n_rows) // 20
    columns = np.column_stack(
        [0 * mod_ids, 0 * mod_ids + 1, *(2 + 5 * mod_ids + i for i in range(5))]
    )
    deltas = rng.random(columns.shape)
    produced = np.zeros((n_rows, n_features))
    consumed = np.ones(n_rows)
    np.put_along_axis(produced, columns, deltas, axis=1)
    csr = 7 * np.arange(n_rows + 1), columns.ravel(), deltas.ravel()
    indices, values, moments, _, _ = recipes._build_weighted_equations(
        consumed, *csr, np.zeros(n_features), None
    )
    gram = SparseGram(n_features, indices, values)
    feature_mask = np.arange(n_features) % 7 != 3
    assert len(indices) < 6 * n_features and len(gram.core) < n_features / 4

    inverse = np.linalg.inv(produced[:, feature_mask].T @ produced[:, feature_mask])
    coefficients = inverse @ produced[:, feature_mask].T @ consumed
    assert gram.solve(feature_mask, moments)[feature_mask] == pytest.approx(
        coefficients, abs=1e-6
    )
    assert gram.inverse_diagonal(feature_mask)[feature_mask] == pytest.approx(
        inverse.diagonal()
    )


def test_recipe_quantities_are_finite_on_edge_cases(spark, odd_dir):
    assert np.isfinite(
        tuples(queries.recipe_inference(spark, odd_dir), "quantity")
    ).all()


@pytest.mark.parametrize(
    "job",
    [
        queries.similar_forces,
        queries.playstyle_clusters,
        queries.launch_prediction,
        queries.production_forecast,
        queries.next_research_recommendation,
        queries.recipe_inference,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job, model, metrics",
    [
        (queries.launch_prediction, "launch prediction", 1),
        (queries.production_forecast, "production forecast", 2),
        (queries.next_research_recommendation, "next research", 2),
    ],
)
def test_job_records_evaluation_metrics(spark, sample_dir, job, model, metrics):
    job(spark, sample_dir)
    metrics_df = read_metrics(spark, f"{ensure_shared_folder(spark)}/model-metrics")
    latest_rows = metrics_df.orderBy(F.desc("measured_at")).take(metrics)
    assert len({row.metric for row in latest_rows}) == metrics
    assert all(row.model == model and 0 < row.value <= 1 for row in latest_rows)

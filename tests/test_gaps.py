import numpy as np
from pyspark.sql.functions import col, pmod, when

from tests import rows
from tickgrid.models.gaps import impute_weekly_prices
from tickgrid.sources.inputs import InputTables


def test_imputation_outperforms_interpolation_on_held_out_weeks(spark, data_root):
    imputed_pdf = impute_weekly_prices(
        InputTables(spark, str(data_root / "sf0.01")).weekly
    ).toPandas()
    scored_pdf = imputed_pdf.dropna()
    assert len(scored_pdf) >= 10_000 and imputed_pdf.actual.isna().any()
    assert (scored_pdf.estimate - scored_pdf.actual).abs().mean() <= 0.8 * (
        scored_pdf.baseline - scored_pdf.actual
    ).abs().mean()


def test_held_out_fold_does_not_leak_into_estimates(spark, awkward_dir):
    weekly_df = InputTables(spark, awkward_dir).weekly
    factor = when(pmod(col("short_id") + col("iso_week"), 5) == 2, 3.0).otherwise(1.0)
    before, after = (
        impute_weekly_prices(df)
        .toPandas()
        .set_index(["short_id", "fuel", "iso_year", "iso_week"])
        .sort_index()
        for df in (
            weekly_df,
            weekly_df.withColumns(
                {fuel: col(fuel) * factor for fuel in ("e5", "e10", "diesel")}
            ),
        )
    )
    is_held_out = (before.fold == 2) & before.actual.notna()
    assert is_held_out.any() and before[is_held_out][["baseline", "estimate"]].equals(
        after[is_held_out][["baseline", "estimate"]]
    )
    assert np.isfinite(before.estimate).all() and (before.estimate > 0).all()


def test_baseline_interpolates_across_year_boundary_and_excludes_own_fold(spark):
    weeks = [
        (0, 2020, 51, 1.0),
        (0, 2020, 52, 0.0),
        (0, 2021, 1, 3.0),
        (0, 2021, 3, 7.0),
        (-7, 2021, 1, 2.0),
    ]
    assert rows.to_sorted_tuples(
        impute_weekly_prices(rows.weekly(spark, *weeks)).drop("fuel", "estimate")
    ) == [
        (-7, 2021, 1, 4, 2.0, None),
        (0, 2020, 51, 1, 1.0, 7.0),
        (0, 2020, 52, 2, None, 2.0),
        (0, 2021, 1, 1, 3.0, 7.0),
        (0, 2021, 2, 2, None, 5.0),
        (0, 2021, 3, 3, 7.0, 3.0),
    ]

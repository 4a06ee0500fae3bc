"""Waterfall reports: each team's rows followed by its manager's subtotal.

A waterfall is built as a set, not a loop: every candidate row gets flags from windows
over its (sm, rbm, abm) path, synthetic rows come from grouped aggregates, and one
ordering key per tenant gives `row_order`. `row_kind` tells real rows from synthetic
ones: `vacant` (vacant posts), `placeholder` (missing managers) and `filled` (gap fill).

Ordering compares names in binary order with nulls last. Rows with equal keys are
ordered by emp_id. Numbering sorts within one regional block at a time and shifts each
block by the size of the blocks before it, so no task sorts a whole tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreport.functions.measures import roll_role
from fieldreport.functions.text import is_vacant, vacancy_label
from fieldreport.operators import hierarchy as h
from fieldreport.session import materialize

WATERFALL_COLUMNS = ["tenant_id", "row_order", "row_kind", "emp_id", "name", "designation", "abm_name",
                     "rbm_name", "sm_name", "state", "city", "hq", "total_camps", "expected_camps",
                     "execution_percent"]
BLOCK = ["tenant_id", "sm_name", "rbm_name"]
GROUP = BLOCK + ["abm_name"]


def _first(partition: list[str], cond: Column, order: list[Column]) -> Column:
    """True on the first row, by `order`, among rows of `partition` meeting `cond`."""
    w = Window.partitionBy(*partition).orderBy((~F.coalesce(cond, F.lit(False))).asc(), *order)
    return F.coalesce(cond, F.lit(False)) & (F.row_number().over(w) == 1)


def _any(partition: list[str], cond: Column) -> Column:
    return F.max(F.coalesce(cond, F.lit(False)).cast("int")).over(Window.partitionBy(*partition)) == 1


def _synthetic(df: DataFrame, designation: str, name: Column, abm: Column, rbm: Column, sm: Column,
               kind: str) -> DataFrame:
    return df.select(
        "tenant_id", F.lit(kind).alias("row_kind"), F.lit("").alias("emp_id"), name.alias("name"),
        F.lit(designation).alias("designation"), abm.alias("abm_name"), rbm.alias("rbm_name"),
        sm.alias("sm_name"), F.lit("").alias("state"), F.lit("").alias("city"), F.lit("").alias("hq"),
        "total_camps", "expected_camps", "execution_percent", *[c for c in df.columns if c.startswith("_k")])


def _number(rows: DataFrame, keys: list[Column], blocks: list[Column]) -> DataFrame:
    """Number each tenant's rows 1.. in `keys` order without sorting a whole tenant in one task.

    The leading keys are the `blocks` columns (ascending, nulls last). Rows are numbered
    within each block (one regional team, a few dozen lines) and shifted by the number
    of rows in the tenant's earlier blocks, a running sum over one row per block.
    """
    names = [f"_blk{i}" for i in range(len(blocks))]
    tagged = rows.select("*", *[b.alias(n) for b, n in zip(blocks, names)])
    within = Window.partitionBy("tenant_id", *names).orderBy(*keys[len(blocks):])
    tagged = tagged.withColumn("_rn", F.row_number().over(within))
    sizes = tagged.groupBy("tenant_id", *names).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy("tenant_id").orderBy(*[F.col(n).asc_nulls_last() for n in names])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col("tenant_id").alias("_t"), *[F.col(n).alias(f"{n}_o") for n in names],
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = F.col("tenant_id") == F.col("_t")
    for n in names:
        cond = cond & F.col(n).eqNullSafe(F.col(f"{n}_o"))
    return (tagged.join(offsets, cond, "inner")
            .withColumn("row_order", (F.col("_off") + F.col("_rn")).cast("int"))
            .select(*WATERFALL_COLUMNS))


def _name_key(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def team_waterfall(summary: DataFrame, vacant_abm_quota: int | None = None) -> DataFrame:
    """Waterfall of an MR-leaf summary (after relabelling and roll-up).

    Per SM (by name), per RBM block: each real team's MR rows then its first ABM row
    (teams by ABM name), the orphans, a `Vacant (<rbm>)` ABM summing the orphans, then the
    block's first RBM row; a block labelled vacant gets a synthetic RBM summing the
    block's ABM rows instead. After all blocks comes the SM group's first SM row.
    Extra ABM, RBM and SM rows of a group and relabelled ABM rows are not shown.
    """
    rows = h.real_area_flags(summary)
    d = F.col("designation")
    emp = F.col("emp_id").asc_nulls_last()
    keep_abm = _first(GROUP, d == "abm", [emp]) & F.col("real_group")
    keep_rbm = _first(BLOCK, d == "rbm", [emp]) & ~is_vacant(F.col("rbm_name"))
    keep_sm = _first(["tenant_id", "sm_name"], d == "sm", [emp])
    segment = (F.when(d == "mr", F.when(F.col("real_group"), 0).otherwise(1))
               .when(d == "abm", 0).when(d == "rbm", 3).otherwise(0))
    rows = rows.withColumns({"_ka": keep_abm, "_kr": keep_rbm, "_ks": keep_sm})
    real = (rows.where((d == "mr") | (F.col("_ka") & (d == "abm")) | (F.col("_kr") & (d == "rbm"))
                       | (F.col("_ks") & (d == "sm")))
            .select("tenant_id", F.when(F.col("emp_id") == "", "placeholder").otherwise("real").alias("row_kind"),
                    "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name", "state", "city", "hq",
                    "total_camps", "expected_camps", "execution_percent",
                    (d == "sm").cast("int").alias("_k_sm"), segment.alias("_k_seg"),
                    F.when(segment == 0, F.col("abm_name")).alias("_k_abm"),
                    (d != "mr").cast("int").alias("_k_mgr")))
    vab = h.vacant_area_rows(summary, vacant_abm_quota).select(
        "*", F.lit(0).alias("_k_sm"), F.lit(2).alias("_k_seg"), F.lit(None).cast("string").alias("_k_abm"),
        F.lit(1).alias("_k_mgr"))
    vacant_abm = _synthetic(vab, "abm", F.col("name"), F.col("name"), F.col("rbm_name"), F.col("sm_name"), "vacant")
    vrb = h.vacant_region_rows(summary).select(
        "*", F.lit(0).alias("_k_sm"), F.lit(3).alias("_k_seg"), F.lit(None).cast("string").alias("_k_abm"),
        F.lit(1).alias("_k_mgr"))
    vacant_rbm = _synthetic(vrb, "rbm", F.col("rbm_name"), F.col("rbm_name"), F.col("rbm_name"),
                            F.col("sm_name"), "vacant")
    allrows = real.unionByName(vacant_abm).unionByName(vacant_rbm)
    keys = [_name_key("sm_name"), F.col("_k_sm"), _name_key("rbm_name"), F.col("_k_seg"),
            _name_key("_k_abm"), F.col("_k_mgr"), emp]
    return _number(allrows, keys, [F.col("sm_name"), F.col("_k_sm"), F.col("rbm_name")])


def standard_summary(roster: DataFrame, camps: DataFrame, mr_quota: int = 4,
                     placeholders: DataFrame | None = None) -> DataFrame:
    """Summary, relabelled, with name-keyed manager totals (the standard roll-up)."""
    summary = h.employee_summary(roster, camps, mr_quota)
    if placeholders is not None:
        summary = summary.unionByName(
            placeholders.select("tenant_id", "emp_id", "name", "designation",
                                h.role_rank(F.col("designation")).alias("rank"), "abm_name", "rbm_name",
                                "sm_name", F.lit("").alias("state"), F.lit("").alias("city"),
                                F.lit("").alias("hq"), "total_camps", "expected_camps"))
    relabelled = h.relabel_stray_managers(summary)
    return h.summary_with_totals(relabelled, h.name_rollup(relabelled))


def waterfall_standard(roster: DataFrame, camps: DataFrame) -> DataFrame:
    return team_waterfall(materialize(standard_summary(roster, camps, 4)))


def reroll(waterfall: DataFrame) -> DataFrame:
    """Recompute each manager line from the waterfall's MR rows keyed by name.

    A manager whose name has no MR rows at its level keeps the value it had.
    """
    mr = waterfall.where(F.col("designation") == "mr")
    totals = h.name_rollup(mr).select(
        "tenant_id", F.col("level").alias("designation"), F.col("manager_name").alias("name"),
        F.col("total_camps").alias("_t"), F.col("expected_camps").alias("_e"))
    joined = waterfall.join(totals, ["tenant_id", "designation", "name"], "left")
    return h.with_percent(
        joined.withColumns({"total_camps": F.coalesce("_t", "total_camps").cast("bigint"),
                            "expected_camps": F.coalesce("_e", "expected_camps").cast("bigint")})
        .drop("_t", "_e")).select(*WATERFALL_COLUMNS)


def waterfall_reconciled(roster: DataFrame, camps: DataFrame) -> DataFrame:
    """Standard waterfall at 2 per MR with one placeholder manager per tenant, then re-rolled."""
    summary = materialize(standard_summary(roster, camps, 2, h.placeholder_managers(roster)))
    return reroll(materialize(team_waterfall(summary)))


def cascade_summary(roster: DataFrame, camps: DataFrame, abm_quota: int = 2) -> DataFrame:
    """Relabelled summary whose totals cascade level by level.

    ABM = sum of MR camps by abm_name, RBM = sum of those ABM rows by rbm_name, SM = sum
    of those RBM rows by sm_name, each looked up by the manager's own-level column (null
    a group). Quota: ABM fixed, RBM and SM the sums of the level below.
    """
    summary = h.employee_summary(roster, camps, 0)
    relabelled = h.relabel_stray_managers(summary)
    d = F.col("designation")

    def level_sum(value: str, below: str, col: str) -> Column:
        return F.sum(F.when(d == below, F.col(value))).over(Window.partitionBy("tenant_id", col))

    rows = relabelled.withColumns({
        "total_camps": F.when(d == "abm", F.coalesce(level_sum("total_camps", "mr", "abm_name"), F.lit(0)))
        .otherwise(F.col("total_camps")).cast("bigint"),
        "expected_camps": F.when(d == "abm", F.lit(abm_quota)).otherwise(F.col("expected_camps")).cast("bigint")})
    for level, below, col in (("rbm", "abm", "rbm_name"), ("sm", "rbm", "sm_name")):
        rows = (rows.withColumns({"_t": level_sum("total_camps", below, col),
                                  "_e": level_sum("expected_camps", below, col)})
                .withColumns({
                    "total_camps": F.when(d == level, F.coalesce("_t", F.lit(0))).otherwise(F.col("total_camps"))
                    .cast("bigint"),
                    "expected_camps": F.when(d == level, F.coalesce("_e", F.lit(0))).otherwise(F.col("expected_camps"))
                    .cast("bigint")})
                .drop("_t", "_e"))
    return h.with_percent(rows)


def cascade_quota(roster: DataFrame, camps: DataFrame) -> DataFrame:
    """Manager rows of the cascade summary: level-by-level totals and quotas."""
    return (cascade_summary(roster, camps).where(F.col("designation") != "mr")
            .select("tenant_id", "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name",
                    "total_camps", "expected_camps", "execution_percent"))


def _truthy(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def fill_gaps_cascade(wf: DataFrame, abm_quota: int = 2) -> DataFrame:
    """Second pass of the cascade preset over its first waterfall.

    Per (sm, rbm, abm) group, a manager row is shown only when it is named as the group;
    an absent manager is added only when every manager above it is absent too. A filled
    ABM sums its MRs; a filled RBM sums the ABM rows shown so far under its name, earlier
    SMs included; a filled SM sums its shown RBM rows. Quotas are then re-summed: every
    ABM holds `abm_quota`, an RBM the sum of ABM quotas under its name, an SM the sum of
    RBM quotas under its name.
    """
    d = F.col("designation")
    sm_present = _any(["tenant_id", "sm_name"], (d == "sm") & (F.col("name") == F.col("sm_name")))
    rbm_present = _any(BLOCK, (d == "rbm") & (F.col("name") == F.col("rbm_name")))
    abm_present = _any(GROUP, (d == "abm") & (F.col("name") == F.col("abm_name")))
    first_order = [F.col("row_order")]
    flagged = wf.withColumns({
        "_smp": sm_present, "_rbp": rbm_present, "_abp": abm_present,
        "_fa": _first(GROUP, d == "abm", first_order), "_fr": _first(BLOCK, d == "rbm", first_order),
        "_fs": _first(["tenant_id", "sm_name"], d == "sm", first_order)})
    shown = flagged.where((d == "mr") | ((d == "abm") & F.col("_abp") & F.col("_fa"))
                          | ((d == "rbm") & F.col("_rbp") & F.col("_fr"))
                          | ((d == "sm") & F.col("_smp") & F.col("_fs")))
    groups = (flagged.groupBy(*GROUP)
              .agg(F.max(F.col("_smp").cast("int")).alias("smp"), F.max(F.col("_rbp").cast("int")).alias("rbp"),
                   F.max(F.col("_abp").cast("int")).alias("abp"),
                   F.coalesce(F.sum(F.when(d == "mr", F.col("total_camps"))), F.lit(0)).alias("mr_total")))
    filled_abm = (groups.where(_truthy(F.col("abm_name")) & (F.col("abp") == 0) & (F.col("rbp") == 0)
                               & (F.col("smp") == 0))
                  .select(*GROUP, F.col("mr_total").cast("bigint").alias("total_camps"),
                          F.lit(abm_quota).cast("bigint").alias("expected_camps"),
                          F.lit(0).alias("execution_percent")))
    filled_abm = _synthetic(filled_abm, "abm", F.col("abm_name"), F.col("abm_name"), F.col("rbm_name"),
                            F.col("sm_name"), "filled")
    base_cols = ["tenant_id", "row_kind", "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name",
                 "state", "city", "hq", "total_camps", "expected_camps", "execution_percent"]
    abm_shown = shown.where(d == "abm").select(*base_cols).unionByName(filled_abm.select(*base_cols))
    # Running total of shown ABM rows per RBM name across SM blocks in report order.
    # Grouping keeps the blocks of a null SM or RBM together, as a join would not.
    parts = flagged.select(*BLOCK, F.col("_smp").cast("int").alias("smp"), F.col("_rbp").cast("int").alias("rbp"), F.lit(None).cast("bigint").alias("blk"))
    parts = parts.unionByName(abm_shown.select(*BLOCK, F.col("total_camps").alias("blk")), allowMissingColumns=True)
    blocks = parts.groupBy(*BLOCK).agg(F.max("smp").alias("smp"), F.max("rbp").alias("rbp"), F.sum("blk").alias("blk"))
    w_run = (Window.partitionBy("tenant_id", "rbm_name").orderBy(_name_key("sm_name"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = blocks.withColumn("run", F.coalesce(F.sum(F.coalesce("blk", F.lit(0))).over(w_run), F.lit(0)))
    filled_rbm = (blocks.where(_truthy(F.col("rbm_name")) & (F.col("rbp") == 0) & (F.col("smp") == 0))
                  .select(*BLOCK, F.col("run").cast("bigint").alias("total_camps"),
                          F.lit(0).cast("bigint").alias("expected_camps"), F.lit(0).alias("execution_percent")))
    filled_rbm = _synthetic(filled_rbm, "rbm", F.col("rbm_name"), F.lit(""), F.col("rbm_name"),
                            F.col("sm_name"), "filled")
    rbm_shown = shown.where(d == "rbm").select(*base_cols).unionByName(filled_rbm.select(*base_cols))
    sm_groups = flagged.groupBy("tenant_id", "sm_name").agg(F.max(F.col("_smp").cast("int")).alias("smp"))
    rbm_tot = rbm_shown.groupBy("tenant_id", "sm_name").agg(F.sum("total_camps").alias("rt"))
    filled_sm = (sm_groups.where(_truthy(F.col("sm_name")) & (F.col("smp") == 0))
                 .join(rbm_tot, ["tenant_id", "sm_name"], "left")
                 .select("tenant_id", "sm_name", F.coalesce("rt", F.lit(0)).cast("bigint").alias("total_camps"),
                         F.lit(0).cast("bigint").alias("expected_camps"), F.lit(0).alias("execution_percent")))
    filled_sm = _synthetic(filled_sm, "sm", F.col("sm_name"), F.lit(""), F.lit(""), F.col("sm_name"), "filled")
    rows = (shown.where(d == "mr").select(*base_cols, "row_order")
            .unionByName(abm_shown.withColumn("row_order", F.lit(None).cast("int")), allowMissingColumns=True)
            .unionByName(rbm_shown.withColumn("row_order", F.lit(None).cast("int")), allowMissingColumns=True)
            .unionByName(shown.where(d == "sm").select(*base_cols).withColumn("row_order", F.lit(None).cast("int")))
            .unionByName(filled_sm.select(*base_cols).withColumn("row_order", F.lit(None).cast("int"))))
    # Re-quota after vacancies and gap fill.
    rows = rows.withColumn("expected_camps", F.when(d == "abm", F.lit(abm_quota)).otherwise(F.col("expected_camps"))
                           .cast("bigint"))
    rbm_q = F.sum(F.when(d == "abm", F.col("expected_camps"))).over(Window.partitionBy("tenant_id", "rbm_name"))
    rows = rows.withColumn("expected_camps", F.when(d == "rbm", F.coalesce(rbm_q, F.lit(0)))
                           .otherwise(F.col("expected_camps")).cast("bigint"))
    sm_q = F.sum(F.when(d == "rbm", F.col("expected_camps"))).over(Window.partitionBy("tenant_id", "sm_name"))
    rows = rows.withColumn("expected_camps", F.when(d == "sm", F.coalesce(sm_q, F.lit(0)))
                           .otherwise(F.col("expected_camps")).cast("bigint"))
    rows = h.with_percent(rows)
    return rows


def waterfall_cascade(roster: DataFrame, camps: DataFrame, abm_quota: int = 2) -> DataFrame:
    summary = materialize(cascade_summary(roster, camps, abm_quota))
    first = materialize(team_waterfall(summary, vacant_abm_quota=abm_quota))
    rows = materialize(fill_gaps_cascade(first, abm_quota))
    return _number(rows, _filled_keys(rows, "row_order"), _filled_blocks())


def _filled_blocks() -> list[Column]:
    d = F.col("designation")
    return [F.col("sm_name"), (d == "sm").cast("int"), F.when(d == "sm", F.lit(None)).otherwise(F.col("rbm_name"))]


def _filled_keys(rows: DataFrame, within: str) -> list[Column]:
    """Order after gap fill: SM, is-SM, RBM, is-RBM, ABM, is-ABM, then `within`."""
    d = F.col("designation")
    # Filled RBM and SM rows sit at the end of their own block whatever their lower names.
    abm_key = F.when(d.isin("rbm", "sm"), F.lit(None)).otherwise(F.col("abm_name"))
    rbm_key = F.when(d == "sm", F.lit(None)).otherwise(F.col("rbm_name"))
    return [_name_key("sm_name"), (d == "sm").cast("int"), rbm_key.asc_nulls_last(), (d == "rbm").cast("int"),
            abm_key.asc_nulls_last(), (d == "abm").cast("int"), F.col(within).asc_nulls_last(),
            F.col("emp_id").asc_nulls_last()]


def area_leaf_summary(roster: DataFrame, camps: DataFrame, quota: int = 4) -> DataFrame:
    """ABM leaves with own camps, and RBM and SM rows carrying their A8 roll-up."""
    leaves = h.area_leaf_rows(roster, camps, quota)
    role = F.lower(F.col("designation"))
    managers = (roster.where(role.isin("rbm", "sm"))
                .select("tenant_id", "emp_id", "name", role.alias("designation"), "abm_name", "rbm_name",
                        "sm_name", "state", "city", "hq"))
    rollup = h.area_leaf_rollup(leaves).select(
        F.col("tenant_id").alias("_tid"), F.col("level").alias("_lvl"), F.col("manager_name").alias("_key"),
        F.col("total_camps").alias("_t"), F.col("expected_camps").alias("_e"))
    key = F.when(F.col("designation") == "rbm", F.col("rbm_name")).otherwise(F.col("sm_name"))
    mgr = managers.withColumn("_own", key)
    mgr = mgr.join(rollup, (mgr.tenant_id == rollup._tid) & (mgr.designation == rollup._lvl)
                   & mgr._own.eqNullSafe(rollup._key), "left")
    mgr = mgr.select("tenant_id", "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name", "state",
                     "city", "hq", F.coalesce("_t", F.lit(0)).cast("bigint").alias("total_camps"),
                     F.coalesce("_e", F.lit(0)).cast("bigint").alias("expected_camps"))
    return h.with_percent(leaves.withColumn("designation", F.lit("abm")).unionByName(mgr))


def waterfall_area_leaf(roster: DataFrame, camps: DataFrame, quota: int = 4) -> DataFrame:
    """Three-level waterfall of ABM leaves with gap-filled RBM and SM rows.

    First pass: per SM, per RBM (null taken as empty text), the ABM rows by name, then the
    block's first RBM row; then the SM group's first SM row. Rows with a null SM other
    than SM rows are not shown. Second pass: an RBM is added when the block has no RBM
    row and its SM group no SM row (all ABM rows of that RBM name, `quota` each); an SM
    is added when its group has no SM row, summing its real RBM rows if any, else its
    ABM rows. Filled rows keep percent 0.
    """
    s = materialize(area_leaf_summary(roster, camps, quota))
    d = F.col("designation")
    rbm_fill = F.coalesce(F.col("rbm_name"), F.lit(""))
    first_block = ["tenant_id", "sm_name", "_rbmf"]
    s = s.withColumn("_rbmf", rbm_fill)
    s = s.withColumns({"_fr1": _first(first_block, d == "rbm", [F.col("emp_id")]),
                       "_fs1": _first(["tenant_id", "sm_name"], d == "sm", [F.col("emp_id")])})
    keep = ((d == "abm") & F.col("sm_name").isNotNull()) \
        | ((d == "rbm") & F.col("sm_name").isNotNull() & F.col("_fr1")) | ((d == "sm") & F.col("_fs1"))
    wf = materialize(s.where(keep).drop("_rbmf", "_fr1", "_fs1").withColumn("row_kind", F.lit("real")))
    sm_present = _any(["tenant_id", "sm_name"], d == "sm")
    rbm_present = _any(BLOCK, d == "rbm")
    flagged = wf.withColumns({
        "_smp": sm_present, "_rbp": rbm_present,
        "_fr": _first(BLOCK, d == "rbm", [F.col("name").asc_nulls_last(), F.col("emp_id")])})
    shown = flagged.where((d == "abm") | ((d == "rbm") & F.col("_fr")) | (d == "sm"))
    base_cols = ["tenant_id", "row_kind", "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name",
                 "state", "city", "hq", "total_camps", "expected_camps", "execution_percent"]
    abm_by_rbm = (wf.where(d == "abm").groupBy("tenant_id", "rbm_name")
                  .agg(F.sum("total_camps").alias("_t"), F.count(F.lit(1)).alias("_n")))
    blocks = (flagged.groupBy(*BLOCK).agg(F.max(F.col("_smp").cast("int")).alias("smp"),
                                          F.max(F.col("_rbp").cast("int")).alias("rbp"))
              .where(_truthy(F.col("rbm_name")) & (F.col("rbp") == 0) & (F.col("smp") == 0))
              .join(abm_by_rbm, ["tenant_id", "rbm_name"], "left")
              .select(*BLOCK, F.coalesce("_t", F.lit(0)).cast("bigint").alias("total_camps"),
                      (F.coalesce("_n", F.lit(0)) * quota).cast("bigint").alias("expected_camps"),
                      F.lit(0).alias("execution_percent")))
    filled_rbm = _synthetic(blocks, "rbm", F.col("rbm_name"), F.lit(""), F.col("rbm_name"), F.col("sm_name"), "filled")
    by_sm = (wf.where(d.isin("abm", "rbm")).groupBy("tenant_id", "sm_name")
             .agg(F.sum(F.when(d == "rbm", 1)).alias("_nr"),
                  F.sum(F.when(d == "rbm", F.col("total_camps"))).alias("_rt"),
                  F.sum(F.when(d == "rbm", F.col("expected_camps"))).alias("_re"),
                  F.sum(F.when(d == "abm", F.col("total_camps"))).alias("_at"),
                  F.sum(F.when(d == "abm", F.col("expected_camps"))).alias("_ae")))
    use_rbm = F.coalesce(F.col("_nr"), F.lit(0)) > 0
    sm_groups = (flagged.groupBy("tenant_id", "sm_name").agg(F.max(F.col("_smp").cast("int")).alias("smp"))
                 .where(_truthy(F.col("sm_name")) & (F.col("smp") == 0))
                 .join(by_sm, ["tenant_id", "sm_name"], "left")
                 .select("tenant_id", "sm_name",
                         F.coalesce(F.when(use_rbm, F.col("_rt")).otherwise(F.col("_at")), F.lit(0)).cast("bigint")
                         .alias("total_camps"),
                         F.coalesce(F.when(use_rbm, F.col("_re")).otherwise(F.col("_ae")), F.lit(0)).cast("bigint")
                         .alias("expected_camps"),
                         F.lit(0).alias("execution_percent")))
    filled_sm = _synthetic(sm_groups, "sm", F.col("sm_name"), F.lit(""), F.lit(""), F.col("sm_name"), "filled")
    rows = (shown.select(*base_cols).unionByName(filled_rbm.select(*base_cols))
            .unionByName(filled_sm.select(*base_cols)))
    return _number(rows, _filled_keys(rows, "name"), _filled_blocks())


def waterfall_by_path(roster: DataFrame, camps: DataFrame, leaf: str = "mr", quota: int = 4) -> DataFrame:
    """Waterfall whose every level adds up to the tenant's total.

    Each leaf counts once, along its own path of SM, RBM and ABM. Names that are missing or blank become
    vacancies of the level above. Every manager on a path has a line, `real` if the roster holds one of
    that name and role, else `filled` or `vacant`; managers without a team have a line of zeros.

    leaf: "mr", or "abm" for the waterfall without medical representatives.
    """
    levels = ["sm", "rbm", "abm"][: 3 if leaf == "mr" else 2]
    role = roll_role(F.col("designation"))
    people = roster.withColumn("designation", role).where(role.isin(leaf, *levels))
    leaves = people.where(role == leaf).join(camps.select("tenant_id", "emp_id", F.col("total_camps").alias("_c")), ["tenant_id", "emp_id"], "left")
    leaves = leaves.withColumns({"total_camps": F.coalesce("_c", F.lit(0)).cast("bigint"), "expected_camps": F.lit(quota).cast("bigint")})
    above = F.lit("")
    for level in levels:
        name = F.col(f"{level}_name")
        leaves = leaves.withColumn(f"{level}_name", F.when(F.trim(name) != "", name).otherwise(vacancy_label(above)))
        above = F.col(f"{level}_name")
    paths = [f"{level}_name" for level in levels]
    tree = leaves.select("tenant_id", *paths, "total_camps", "expected_camps")
    for depth, level in enumerate(levels, 1):
        own = [F.col(c) if k < depth else F.lit(None).cast("string").alias(c) for k, c in enumerate(paths)]
        tree = tree.union(people.where(role == level).select("tenant_id", *own, F.lit(0).cast("bigint"), F.lit(0).cast("bigint")))
    sums = tree.rollup("tenant_id", *paths).agg(F.sum("total_camps").alias("total_camps"), F.sum("expected_camps").alias("expected_camps"), F.grouping_id().alias("_g"))
    known = people.where(role != leaf).groupBy("tenant_id", "designation", "name").agg(F.min(F.struct("emp_id", "state", "city", "hq")).alias("who"))
    rows = leaves.withColumn("row_kind", F.lit("real"))
    for depth, level in enumerate(levels, 1):
        name = F.col(paths[depth - 1])
        lines = sums.where((F.col("_g") == (1 << len(levels) - depth) - 1) & (F.trim(name) != "")).withColumns({"designation": F.lit(level), "name": name})
        lines = lines.join(known, ["tenant_id", "designation", "name"], "left")
        kind = F.when(F.col("who").isNotNull(), "real").when(is_vacant(name), "vacant").otherwise("filled")
        lines = lines.withColumns({"row_kind": kind, **{c: F.coalesce(F.col("who")[c], F.lit("")) for c in ("emp_id", "state", "city", "hq")}})
        rows = rows.unionByName(lines.drop("_g", "who"), allowMissingColumns=True)
    rows = materialize(h.with_percent(rows))
    return _number(rows, _filled_keys(rows, "name"), _filled_blocks())

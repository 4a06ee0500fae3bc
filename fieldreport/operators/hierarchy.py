"""Management hierarchy: roles, stray-post relabelling, roll-ups and vacant posts.

All inputs here are roster-sized (one row per employee), so windows partitioned by
tenant and manager name replace the per-group loops of a row-by-row implementation.
Null is a value of its own in every grouping unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreport.functions.measures import execution_percent, role_rank, roll_role
from fieldreport.functions.text import is_vacant, vacancy_label

LEVELS = ("abm", "rbm", "sm")
PATH = ["sm_name", "rbm_name", "abm_name"]
SUMMARY_COLUMNS = ["tenant_id", "emp_id", "name", "designation", "rank", "abm_name", "rbm_name",
                   "sm_name", "state", "city", "hq", "total_camps", "expected_camps"]
RELABEL_COLUMNS = ["tenant_id", "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name",
                   "total_camps", "expected_camps"]


def with_percent(df: DataFrame) -> DataFrame:
    return df.withColumn("execution_percent", execution_percent(F.col("total_camps"), F.col("expected_camps")))


def employee_summary(roster: DataFrame, camps: DataFrame, mr_quota: int = 4) -> DataFrame:
    """One row per roster employee with the role used for roll-ups and own camps.

    `camps` holds (tenant_id, emp_id, total_camps). Rows labelled mr carry their own
    camps (0 when idle) and the quota; manager rows carry 0 and 0, so a manager's own
    camps never count.
    """
    role = roll_role(F.col("designation"))
    is_mr = role == "mr"
    joined = roster.join(camps.select("tenant_id", "emp_id", F.col("total_camps").alias("_camps")),
                         ["tenant_id", "emp_id"], "left")
    return joined.select(
        "tenant_id", "emp_id", "name", role.alias("designation"), role_rank(role).alias("rank"),
        "abm_name", "rbm_name", "sm_name", "state", "city", "hq",
        F.when(is_mr, F.coalesce("_camps", F.lit(0))).otherwise(0).cast("bigint").alias("total_camps"),
        F.when(is_mr, F.lit(mr_quota)).otherwise(0).cast("bigint").alias("expected_camps"))


def _anchor_value(value: str, is_anchor: Column, order: Column, window: Window) -> tuple[Column, Column]:
    """(has_anchor, anchor's value) over `window`; the anchor is the smallest `order` among anchors."""
    flag = F.coalesce(is_anchor, F.lit(False))
    has = F.max(flag.cast("int")).over(window) == 1
    val = F.min_by(F.col(value), F.when(flag, order)).over(window)
    return has, val


def relabel_stray_managers(summary: DataFrame) -> DataFrame:
    """Mark rows filed under a manager of another region or sales team as under a vacant post.

    Step 1, per area manager name A: the anchor is the highest-ranked row (then smallest
    emp_id) named A among rows with abm_name A. Rows with abm_name A under another
    non-null regional manager become `Vacant (<their rbm_name>)`, ABM rows by name too.
    Step 2, per regional manager name R after step 1: the anchor is the RBM row named R
    (smallest emp_id). Rows under another non-null sales manager get rbm_name
    `Vacant (<their sm_name>)`.
    """
    w1 = Window.partitionBy("tenant_id", "abm_name")
    has1, anchor_rbm = _anchor_value(
        "rbm_name", F.col("name") == F.col("abm_name"),
        F.struct((-F.col("rank")).alias("r"), F.col("emp_id").alias("e")), w1)
    move1 = has1 & F.col("rbm_name").isNotNull() & (anchor_rbm.isNull() | (F.col("rbm_name") != anchor_rbm))
    step1 = (summary.withColumn("_move", move1)
             .withColumns({
                 "name": F.when(F.col("_move") & (F.col("designation") == "abm"),
                                vacancy_label(F.col("rbm_name"))).otherwise(F.col("name")),
                 "abm_name": F.when(F.col("_move"), vacancy_label(F.col("rbm_name"))).otherwise(F.col("abm_name"))})
             .drop("_move"))
    w2 = Window.partitionBy("tenant_id", "rbm_name")
    has2, anchor_sm = _anchor_value(
        "sm_name", (F.col("designation") == "rbm") & (F.col("name") == F.col("rbm_name")),
        F.col("emp_id"), w2)
    move2 = has2 & F.col("sm_name").isNotNull() & (anchor_sm.isNull() | (F.col("sm_name") != anchor_sm))
    return (step1.withColumn("_move", move2)
            .withColumn("rbm_name", F.when(F.col("_move"), vacancy_label(F.col("sm_name")))
                        .otherwise(F.col("rbm_name")))
            .drop("_move"))


def name_rollup(relabelled: DataFrame) -> DataFrame:
    """Camps and quota of mr rows summed per manager name at each level.

    The key is the bare name, so namesakes under different parents merge; null names
    form no row. One pass: each mr row is unpivoted to its three (level, name) pairs.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(f"{level}_name").alias("manager_name"))
        for level in LEVELS]))
    return with_percent(
        relabelled.where(F.col("designation") == "mr")
        .select("tenant_id", "total_camps", "expected_camps", pairs.alias("p"))
        .select("tenant_id", "p.level", "p.manager_name", "total_camps", "expected_camps")
        .where(F.col("manager_name").isNotNull())
        .groupBy("tenant_id", "level", "manager_name")
        .agg(F.sum("total_camps").cast("bigint").alias("total_camps"),
             F.sum("expected_camps").cast("bigint").alias("expected_camps")))


def summary_with_totals(relabelled: DataFrame, rollup: DataFrame) -> DataFrame:
    """Managers take the name-keyed team totals of their level; mr rows keep their own."""
    totals = rollup.select("tenant_id", F.col("level").alias("designation"), F.col("manager_name").alias("name"),
                           F.col("total_camps").alias("_t"), F.col("expected_camps").alias("_e"))
    is_mr = F.col("designation") == "mr"
    joined = relabelled.join(totals, ["tenant_id", "designation", "name"], "left")
    return with_percent(
        joined.withColumns({
            "total_camps": F.when(is_mr, F.col("total_camps")).otherwise(F.coalesce("_t", F.lit(0))).cast("bigint"),
            "expected_camps": F.when(is_mr, F.col("expected_camps")).otherwise(F.coalesce("_e", F.lit(0)))
            .cast("bigint")})
        .drop("_t", "_e"))


def real_area_flags(rows: DataFrame) -> DataFrame:
    """Adds `real_group`: the row's abm_name is a real team of its (sm, rbm) block.

    A real team is an abm_name value (null included) without the vacancy label that has
    at least one ABM row in the block.
    """
    w = Window.partitionBy("tenant_id", *PATH)
    has_abm = F.max((F.col("designation") == "abm").cast("int")).over(w) == 1
    return rows.withColumn("real_group", has_abm & ~is_vacant(F.col("abm_name")))


def vacant_area_rows(relabelled: DataFrame, quota: int | None = None) -> DataFrame:
    """One synthetic vacant ABM row per block whose mr rows have no real team.

    Orphans are the block's mr rows outside every real team; the row sums their camps and
    quota (or carries a fixed `quota` when given). Orphans keep their own rows elsewhere.
    """
    orphans = real_area_flags(relabelled).where((F.col("designation") == "mr") & ~F.col("real_group"))
    expected = F.lit(quota).cast("bigint") if quota is not None else F.sum("expected_camps").cast("bigint")
    return with_percent(
        orphans.groupBy("tenant_id", "sm_name", "rbm_name")
        .agg(F.sum("total_camps").cast("bigint").alias("total_camps"), expected.alias("expected_camps"))
        .select("tenant_id", "sm_name", "rbm_name", vacancy_label(F.col("rbm_name")).alias("name"),
                "total_camps", "expected_camps"))


def vacant_region_rows(summary: DataFrame) -> DataFrame:
    """One synthetic RBM row per block labelled as under a vacant regional post.

    It sums the block's ABM rows of the summary (not the synthetic vacant ABM rows);
    a block without that label gets no row, even without a real regional manager.
    """
    is_abm = F.col("designation") == "abm"
    return with_percent(
        summary.where(is_vacant(F.col("rbm_name")))
        .groupBy("tenant_id", "sm_name", "rbm_name")
        .agg(F.coalesce(F.sum(F.when(is_abm, F.col("total_camps"))), F.lit(0)).cast("bigint").alias("total_camps"),
             F.coalesce(F.sum(F.when(is_abm, F.col("expected_camps"))), F.lit(0)).cast("bigint").alias("expected_camps"))
        .select("tenant_id", "sm_name", "rbm_name", F.col("rbm_name").alias("name"),
                "total_camps", "expected_camps"))


def path_rollup(summary: DataFrame) -> DataFrame:
    """Roll-up of mr rows keyed on the full management path; levels add up to the tenant.

    One rollup() over (sm, rbm, abm) produces all four levels; grouping_id tells a
    rolled-up column from a real null name.
    """
    gid = F.col("_g")
    level = F.when(gid == 0, "abm").when(gid == 1, "rbm").when(gid == 3, "sm").otherwise("tenant")
    return with_percent(
        summary.where(F.col("designation") == "mr")
        .rollup("tenant_id", "sm_name", "rbm_name", "abm_name")
        .agg(F.sum("total_camps").cast("bigint").alias("total_camps"),
             F.sum("expected_camps").cast("bigint").alias("expected_camps"),
             F.grouping_id().alias("_g"))
        .where(F.col("_g") < 8)
        .select("tenant_id", level.alias("level"), "sm_name", "rbm_name", "abm_name",
                "total_camps", "expected_camps"))


def area_leaf_rows(roster: DataFrame, camps: DataFrame, quota: int = 4) -> DataFrame:
    """ABM leaves (designation lower-cased without trimming equal to abm) with own camps and quota."""
    return (roster.where(F.lower(F.col("designation")) == "abm")
            .join(camps.select("tenant_id", "emp_id", F.col("total_camps").alias("_camps")),
                  ["tenant_id", "emp_id"], "left")
            .select("tenant_id", "emp_id", "name", "abm_name", "rbm_name", "sm_name", "state", "city", "hq",
                    F.coalesce("_camps", F.lit(0)).cast("bigint").alias("total_camps"),
                    F.lit(quota).cast("bigint").alias("expected_camps")))


def area_leaf_rollup(leaves: DataFrame) -> DataFrame:
    """ABM camps and quota summed straight to RBM and SM names; null is a group of its own."""
    by_rbm = F.col("_g") == 1
    return with_percent(
        leaves.groupingSets([["tenant_id", "rbm_name"], ["tenant_id", "sm_name"]],
                            "tenant_id", "rbm_name", "sm_name")
        .agg(F.sum("total_camps").cast("bigint").alias("total_camps"),
             F.sum("expected_camps").cast("bigint").alias("expected_camps"),
             F.grouping_id().alias("_g"))
        .select("tenant_id", F.when(by_rbm, "rbm").otherwise("sm").alias("level"),
                F.when(by_rbm, F.col("rbm_name")).otherwise(F.col("sm_name")).alias("manager_name"),
                "total_camps", "expected_camps"))


def manager_references(roster: DataFrame) -> DataFrame:
    """(tenant_id, level, manager_name) for every non-null name at each level of each row."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(f"{level}_name").alias("manager_name"))
        for level in LEVELS]))
    return (roster.select("tenant_id", pairs.alias("p"))
            .select("tenant_id", "p.level", "p.manager_name")
            .where(F.col("manager_name").isNotNull()))


def distinct_managers(roster: DataFrame) -> DataFrame:
    return manager_references(roster).distinct()


def manager_holders(roster: DataFrame) -> DataFrame:
    """(tenant_id, level, manager_name, emp_id) of employees whose own role is a manager level."""
    return (roster.withColumn("level", F.lower(F.col("designation")))
            .where(F.col("level").isin(*LEVELS) & F.col("name").isNotNull())
            .select("tenant_id", "level", F.col("name").alias("manager_name"), "emp_id"))


def missing_managers(roster: DataFrame) -> DataFrame:
    """Names referenced at a level with no employee of that role and name, with reference counts."""
    refs = (manager_references(roster).groupBy("tenant_id", "level", "manager_name")
            .agg(F.count(F.lit(1)).alias("referencing_rows")))
    return refs.join(manager_holders(roster), ["tenant_id", "level", "manager_name"], "left_anti")


def namesake_managers(roster: DataFrame) -> DataFrame:
    """Manager names held by two or more employees of the same role."""
    return (manager_holders(roster).groupBy("tenant_id", "level", "manager_name")
            .agg(F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("emp_id")).alias("emp_ids"))
            .where(F.col("holders") >= 2))


def stray_assignments(roster: DataFrame) -> DataFrame:
    """Area manager names that appear under two or more regional managers."""
    return (roster.where(F.col("abm_name").isNotNull())
            .groupBy("tenant_id", "abm_name")
            .agg(F.sort_array(F.collect_set("rbm_name")).alias("rbm_names"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("rbm_names") >= 2))


def placeholder_managers(roster: DataFrame) -> DataFrame:
    """The placeholder row that survives per tenant among zero rows made for missing managers.

    All placeholders share the empty employee id, so only one survives: the highest
    level, then the smallest name.
    """
    missing = missing_managers(roster)
    level_rank = role_rank(F.col("level"))
    best = (missing.groupBy("tenant_id")
            .agg(F.min_by(F.struct("level", "manager_name"),
                          F.struct((-level_rank).alias("r"), F.col("manager_name").alias("n"))).alias("m")))
    name = F.col("m.manager_name")
    return best.select("tenant_id", F.lit("").alias("emp_id"), name.alias("name"),
                       F.col("m.level").alias("designation"), name.alias("abm_name"),
                       name.alias("rbm_name"), name.alias("sm_name"),
                       F.lit(0).cast("bigint").alias("total_camps"),
                       F.lit(0).cast("bigint").alias("expected_camps"))


def placeholder_rollup(roster: DataFrame, summary: DataFrame) -> DataFrame:
    """Every missing manager as a placeholder under the parents its team names most often.

    The levels at and below the post hold the missing name itself. Parents are counted over rows that
    name the next higher manager; ties go to the smallest names, nulls last. Camps and quota are those
    of the team's mr rows in `summary`.
    """
    nobody = F.lit(None).cast("string")
    post = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(f"{level}_name").alias("manager_name"), parent.alias("parent"), top.alias("top"))
        for level, parent, top in (("abm", F.col("rbm_name"), F.col("sm_name")), ("rbm", F.col("sm_name"), nobody))]))
    named = roster.select("tenant_id", post.alias("p")).select("tenant_id", "p.*").where(F.col("parent") != "")
    key = ["tenant_id", "level", "manager_name"]
    parents = (named.groupBy(*key, "parent", "top").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*key).agg(F.min_by(F.struct("parent", "top"), F.struct(
                   (-F.col("n")).alias("n"), "parent", F.col("top").isNull().alias("no_top"), "top")).alias("above")))
    level, name = F.col("level"), F.col("manager_name")
    total = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_camps", "expected_camps")]
    return with_percent(
        missing_managers(roster).join(parents, key, "left").join(name_rollup(summary), key, "left")
        .select("tenant_id", level.alias("designation"), name.alias("name"), F.lit("").alias("emp_id"), name.alias("abm_name"),
                F.when(level == "abm", F.col("above.parent")).otherwise(name).alias("rbm_name"),
                F.when(level == "abm", F.col("above.top")).when(level == "rbm", F.col("above.parent")).otherwise(name).alias("sm_name"),
                *total))

"""Revenue sliced by any attributes of the star schema.

``revenue_by(star, group_by, filters)`` answers "revenue and lines by X where
Y" for attributes written ``dimension.column`` (``dim_customers.country``,
``dim_date.year``, ``dim_suppliers.region``) or plain fact columns
(``discount``).  The fact is first aggregated by only the keys the question
needs, then joined to only the dimensions it names, so a question about
customer countries never touches products, and the joins see one row per key
combination instead of one per line.

Dimensions join the fact by their keys; ``dim_suppliers`` is reached through
``dim_products.supplier_id`` and ``dim_date`` through ``order_date``.  As in
the other reports, a fact row matching several dimension rows counts once per
row and an unmatched row gets null attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.revenue import line_revenue
from starmart.session import ensure_checkpoint_dir

# How each dimension is reached: (key column on the fact side, key column in the dimension, via dimension).
DIMENSION_LINKS = {
    "dim_customers": ("customer_id", "customer_id", None),
    "dim_employees": ("employee_id", "employee_id", None),
    "dim_shippers": ("shipper_id", "shipper_id", None),
    "dim_products": ("product_id", "product_id", None),
    "dim_date": ("order_date", "full_date", None),
    "dim_suppliers": ("supplier_id", "supplier_id", "dim_products"),
}


def _split(attr: str) -> tuple[str | None, str]:
    return tuple(attr.split(".", 1)) if "." in attr else (None, attr)


def _alias(attr: str) -> str:
    return attr.replace(".", "__")


def revenue_by(star: dict[str, DataFrame], group_by: list[str], filters: dict | None = None) -> DataFrame:
    """Revenue and line count per combination of ``group_by`` attributes.

    ``filters`` maps attributes to a value or a list of values; rows whose
    attribute is not among them are left out.  Output columns are the
    attribute column names (``dimension__column`` when two dimensions share a
    name), then ``revenue`` and ``lines``.
    """
    filters = filters or {}
    attrs = list(dict.fromkeys([*group_by, *filters]))
    dims = {d for d, _ in map(_split, attrs) if d is not None}
    unknown = dims - set(DIMENSION_LINKS)
    if unknown:
        raise ValueError(f"unknown dimensions {sorted(unknown)}")
    needed = set(dims)
    for d in list(dims):
        via = DIMENSION_LINKS[d][2]
        if via:
            needed.add(via)
    fact_cols = [c for d, c in map(_split, attrs) if d is None]
    keys = sorted({DIMENSION_LINKS[d][0] for d in needed if DIMENSION_LINKS[d][2] is None} | set(fact_cols))
    rows = star["fact_sales"].groupBy(*keys).agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    # Keys get names of their own, because dimensions have columns of the same names.
    rows = rows.withColumnsRenamed({k: f"__f_{k}" for k in keys if k not in fact_cols}).withColumns(
        {f"__f_{k}": F.col(k) for k in keys if k in fact_cols})
    names = [c for _, c in map(_split, attrs)]
    out_name = {a: (c if names.count(c) == 1 else _alias(a)) for a, (_, c) in zip(attrs, map(_split, attrs))}
    for d in sorted(needed, key=lambda x: DIMENSION_LINKS[x][2] is not None):
        fact_key, dim_key, _ = DIMENSION_LINKS[d]
        wanted = [c for dd, c in map(_split, attrs) if dd == d]
        if d == "dim_products" and "dim_suppliers" in needed:
            wanted = [*wanted, "supplier_id"]
        cols = [F.col(dim_key).alias(f"__k_{d}")]
        cols += [F.col(c).alias(out_name.get(f"{d}.{c}", f"__{d}_{c}")) for c in dict.fromkeys(wanted)]
        side = star[d].select(*cols)
        if d == "dim_suppliers":
            # The supplier key arrives with the product attributes.
            left_key = F.col(out_name.get("dim_products.supplier_id", "__dim_products_supplier_id"))
        else:
            left_key = F.col(f"__f_{fact_key}")
        rows = rows.join(side, left_key == F.col(f"__k_{d}"), "left").drop(f"__k_{d}")
    conditions = []
    for attr, value in filters.items():
        values = value if isinstance(value, (list, tuple, set)) else [value]
        conditions.append(F.col(out_name[attr]).isin(*values))
    if conditions:
        rows = rows.where(reduce(lambda a, b: a & b, conditions))
    groups = [out_name[a] for a in group_by]
    return rows.groupBy(*groups).agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("lines").cast("bigint").alias("lines")
    )


def revenue_by_any_attribute(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue and lines for each value of each column of each dimension.

    Lines are added up once, for the values of every key, so each dimension
    joins one row per key before its rows are spread over their attributes.
    """
    ensure_checkpoint_dir(star["fact_sales"].sparkSession)
    keys = sorted({key for key, _, via in DIMENSION_LINKS.values() if not via})
    # Saved, because filters would otherwise give each dimension its own pass over the fact.
    per_key = star["fact_sales"].groupingSets([[k] for k in keys], *keys).agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"), *(F.grouping(k).alias(f"__no_{k}") for k in keys)).checkpoint()
    parts = []
    for dimension, (fact_key, key, via) in DIMENSION_LINKS.items():
        fact_key = DIMENSION_LINKS[via][0] if via else fact_key
        rows = per_key.where(F.col(f"__no_{fact_key}") == 0).select(F.col(fact_key).alias("__key"), "revenue", "lines")
        if via:
            middle = star[via].select(F.col(DIMENSION_LINKS[via][1]).alias("__via"), F.col(key).alias("__next"))
            rows = rows.join(middle, F.col("__key") == F.col("__via"), "left").select(F.col("__next").alias("__key"), "revenue", "lines")
        side = star[dimension]
        values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"__a_{c}").cast("string").alias("value")) for c in side.columns])
        side = side.toDF(*[f"__a_{c}" for c in side.columns])
        joined = rows.join(side, F.col("__key") == F.col(f"__a_{key}"), "left")
        parts.append(joined.select(F.lit(dimension).alias("dimension"), F.explode(values).alias("x"), "revenue", "lines")
                     .groupBy("dimension", "x.attribute", "x.value")
                     .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("lines").alias("lines")))
    return reduce(DataFrame.unionByName, parts)

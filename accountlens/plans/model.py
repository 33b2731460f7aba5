"""A declarative semantic model that compiles queries on entities and metrics into DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName, as_column, explode_records
from accountlens.functions.numbers import zero_if_null, safe_divide
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import top_n
from accountlens.operators.unions import union_all

# A dimension filter: a value to match, or a function that builds a predicate from the column.
Test = Callable[[Column], Column] | Any


class RequestError(ValueError):
    """Raised for a query that the model cannot answer correctly."""


@dataclass(frozen=True, eq=False)
class Entity:
    """A table in the model. ``key`` is its primary key; only entities with a key can be parents."""

    name: str
    rows: DataFrame
    key: Sequence[str] = ()
    description: str = ""
    synonyms: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class Relationship:
    """A many-to-one relationship in which ``columns`` is the foreign key from ``child`` to ``parent``."""

    child: str
    columns: Sequence[str]
    parent: str

    @property
    def link(self) -> list[str]:
        """The join key aliases used on both sides of the join."""
        return [f"_{self.parent}_{column}" for column in self.columns]


@dataclass(frozen=True, eq=False)
class Dimension:
    """A field to group or filter by: ``value`` if given, otherwise the entity's column called ``name``.

    Set ``category`` to a description to mark a low-cardinality dimension as categorical.
    """

    entity: str
    name: str
    synonyms: Sequence[str] = ()
    value: ColumnOrName | None = None
    category: str | None = None

    def column(self) -> Column:
        """Return the dimension as a column expression on its entity."""
        return as_column(self.name if self.value is None else self.value)


@dataclass(frozen=True, eq=False)
class Metric:
    """The sum, count or mean of ``fact``, a column expression on the entity. Nulls are ignored."""

    entity: str
    name: str
    aggregation: Literal["sum", "count", "mean"]
    fact: ColumnOrName
    synonyms: Sequence[str] = ()

    def subtotals(self) -> list[Column]:
        """Return additive partial aggregates that can be rolled up to any coarser grain."""
        count = F.count(self.fact).alias(f"_count_{self.name}")
        if self.aggregation == "count":
            return [count]
        return [count, F.sum(self.fact).alias(f"_sum_{self.name}")]

    def total(self, subtotals: DataFrame) -> Column:
        """Return the aggregate expression that computes the metric from its subtotals."""
        count = F.sum(f"_count_{self.name}")
        total = F.sum(f"_sum_{self.name}")
        if self.aggregation == "count":
            return zero_if_null(count)
        if self.aggregation == "mean":
            return safe_divide(total, count)
        return total.cast(subtotals.schema[f"_sum_{self.name}"].dataType)


Declaration = Entity | Relationship | Dimension | Metric
Field = TypeVar("Field", Dimension, Metric)


class SemanticModel:
    """Entities, their relationships, and the dimensions and metrics defined on them."""

    def __init__(self, *declarations: Declaration):
        self.declarations = declarations
        self.entities = {
            item.name: item for item in declarations if isinstance(item, Entity)
        }
        self.relationships = [
            item for item in declarations if isinstance(item, Relationship)
        ]
        self.dimensions = [item for item in declarations if isinstance(item, Dimension)]
        self.metrics = [item for item in declarations if isinstance(item, Metric)]
        self._check_declarations()

    def extended(self, *declarations: Declaration) -> "SemanticModel":
        """Return a new model with the given declarations added."""
        return SemanticModel(*self.declarations, *declarations)

    def query(
        self,
        dimensions: Sequence[str] = (),
        metrics: Sequence[str] = (),
        where: Mapping[str, Test] | None = None,
        order_by: Sequence[str] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """Return the metrics grouped by the dimensions, or detail rows if no metrics are given.

        Reference fields as ``name`` or ``entity.name``; both parts are case-insensitive and accept
        synonyms. Prefix an ``order_by`` field with ``-`` to sort descending. Setting ``limit`` adds
        a ``rank`` column. Rows with no matching parent are grouped under null. Raises
        :class:`RequestError` for an unknown or ambiguous name, or if rows would be double-counted.
        """
        selected_dims = [self._resolve(name, self.dimensions) for name in dimensions]
        filters = {
            self._resolve(name, self.dimensions): criterion
            for name, criterion in (where or {}).items()
        }
        selected_metrics = [self._resolve(name, self.metrics) for name in metrics]
        sort_keys = [
            self._sort_key(name, [*selected_dims, *selected_metrics])
            for name in order_by
        ]
        if limit is not None and not sort_keys:
            raise RequestError("a limit needs an order")
        result = (
            self._summary(selected_dims, selected_metrics, filters)
            if selected_metrics
            else self._listing(selected_dims, filters)
        )
        if limit is not None:
            return top_n(result, limit, *sort_keys)
        return result.orderBy(*sort_keys) if sort_keys else result

    def dictionary(self) -> DataFrame:
        """Return a data dictionary of categorical values with row counts and descriptions."""
        categories = [dimension for dimension in self.dimensions if dimension.category]
        return union_all(
            _category_counts(
                self.entities[name], [c for c in categories if c.entity == name]
            )
            for name in dict.fromkeys(category.entity for category in categories)
        )

    def _resolve(self, name: str, fields: Sequence[Field]) -> Field:
        entity, _, field_name = name.strip().lower().rpartition(".")
        matches = [field for field in fields if _matches_name(field, field_name)]
        if entity:
            matches = [
                field
                for field in matches
                if _matches_name(self.entities[field.entity], entity)
            ]
        if not matches:
            raise RequestError(
                f"unknown name {name!r}; choose from {[f.name for f in fields]}"
            )
        if len(matches) > 1:
            raise RequestError(
                f"ambiguous name {name!r}; it may mean {[f.name for f in matches]}"
            )
        return matches[0]

    def _sort_key(self, name: str, fields: Sequence[Dimension | Metric]) -> Column:
        direction = F.desc_nulls_last if name.startswith("-") else F.asc_nulls_last
        return direction(self._resolve(name.removeprefix("-"), fields).name)

    def _summary(
        self,
        selected_dims: list[Dimension],
        metrics: list[Metric],
        filters: dict[Dimension, Test],
    ) -> DataFrame:
        """Compute the metrics, aggregating each entity separately to avoid join fan-out."""
        subtotals = union_all(
            self._rows(
                entity,
                selected_dims,
                filters,
                [m for m in metrics if m.entity == entity],
            )
            for entity in dict.fromkeys(metric.entity for metric in metrics)
        )
        totals = [metric.total(subtotals).alias(metric.name) for metric in metrics]
        return subtotals.groupBy(*(dimension.name for dimension in selected_dims)).agg(
            *totals
        )

    def _listing(
        self, selected_dims: list[Dimension], filters: dict[Dimension, Test]
    ) -> DataFrame:
        if not selected_dims:
            raise RequestError("a request needs a dimension or a metric")
        base_entity = max(
            (dimension.entity for dimension in selected_dims),
            key=lambda e: len(self._reach(e)),
        )
        return self._rows(base_entity, selected_dims, filters).select(
            *(dimension.name for dimension in selected_dims)
        )

    def _rows(
        self,
        entity: str,
        selected_dims: list[Dimension],
        filters: dict[Dimension, Test],
        metrics: Sequence[Metric] = (),
    ) -> DataFrame:
        """Return an entity's filtered rows, or their subtotals, joined to all required dimensions."""
        required_dims = list(dict.fromkeys([*selected_dims, *filters]))
        for dimension in required_dims:
            if dimension.entity not in self._reach(entity):
                raise RequestError(
                    f"a row of {entity} has no single {dimension.name} and would count twice"
                )
        pre_join_filters = [
            _build_predicate(d.column(), c)
            for d, c in filters.items()
            if d.entity == entity
        ]
        post_join_filters = [
            _build_predicate(F.col(d.name), c)
            for d, c in filters.items()
            if d.entity != entity
        ]

        df = _apply_filters(self.entities[entity].rows, pre_join_filters)
        columns = self._own_columns(entity, required_dims)
        # Pre-aggregate by the foreign keys so that the joins never process raw rows.
        subtotals = [subtotal for metric in metrics for subtotal in metric.subtotals()]
        df = df.groupBy(*columns).agg(*subtotals) if metrics else df.select(*columns)
        return _apply_filters(
            self._join_parents(entity, df, required_dims), post_join_filters
        )

    def _own_columns(self, entity: str, required_dims: list[Dimension]) -> list[Column]:
        dimension_cols = [
            d.column().alias(d.name) for d in required_dims if d.entity == entity
        ]
        foreign_keys = [
            _alias_columns(r.columns, r.link)
            for r in self._routes(entity, required_dims)
        ]
        return dimension_cols + [
            column for foreign_key in foreign_keys for column in foreign_key
        ]

    def _join_parents(
        self, entity: str, df: DataFrame, required_dims: list[Dimension]
    ) -> DataFrame:
        for rel in self._routes(entity, required_dims):
            parent = self.entities[rel.parent]
            columns = [
                *_alias_columns(parent.key, rel.link),
                *self._own_columns(parent.name, required_dims),
            ]
            parent_df = self._join_parents(
                parent.name, parent.rows.select(*columns), required_dims
            )
            df = lookup_join(df, parent_df, rel.link).drop(*rel.link)
        return df

    def _routes(
        self, entity: str, required_dims: list[Dimension]
    ) -> list[Relationship]:
        """Return the entity's relationships that are on a join path to a required dimension."""
        return [
            rel
            for rel in self.relationships
            if rel.child == entity
            and any(d.entity in self._reach(rel.parent) for d in required_dims)
        ]

    def _reach(self, entity: str) -> list[str]:
        """Return the entity and all its ancestors."""
        visited = [entity]
        for current in visited:
            for parent in (r.parent for r in self.relationships if r.child == current):
                if parent in visited:
                    raise ValueError(
                        f"{entity} reaches {parent} twice; give each role its entity"
                    )
                visited.append(parent)
        return visited

    def _check_declarations(self) -> None:
        fields = [*self.dimensions, *self.metrics]
        referenced = {field.entity for field in fields}
        referenced.update(
            name for rel in self.relationships for name in (rel.child, rel.parent)
        )
        if unknown := referenced - set(self.entities):
            raise ValueError(f"undeclared entities: {sorted(unknown)}")
        if len({field.name for field in fields}) < len(fields):
            raise ValueError("two dimensions or metrics have the same name")
        for rel in self.relationships:
            if len(rel.columns) != len(self.entities[rel.parent].key):
                raise ValueError(
                    f"{rel.child} does not point to the whole key of {rel.parent}"
                )
        for entity in self.entities:
            self._reach(entity)


def _category_counts(entity: Entity, categories: Sequence[Dimension]) -> DataFrame:
    """Count rows per value for all of an entity's categorical dimensions in a single pass."""
    values = explode_records(
        {"dimension": c.name, "value": c.column().cast("string"), "meaning": c.category}
        for c in categories
    )
    counts = entity.rows.select(values).groupBy("dimension", "value", "meaning").count()
    return counts.select(
        F.lit(entity.name).alias("table_name"),
        "dimension",
        "value",
        F.col("count").alias("row_count"),
        F.lit(", ".join(entity.synonyms) or None)
        .cast("string")
        .alias("table_synonyms"),
        F.lit(entity.description).alias("table_description"),
        F.col("meaning").alias("dimension_description"),
    )


def _matches_name(item: Entity | Dimension | Metric, name: str) -> bool:
    return name in (alias.lower() for alias in (item.name, *item.synonyms))


def _build_predicate(column: Column, criterion: Test) -> Column:
    return criterion(column) if callable(criterion) else column.eqNullSafe(criterion)


def _apply_filters(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    for condition in conditions:
        df = df.where(condition)
    return df


def _alias_columns(columns: Sequence[str], aliases: Sequence[str]) -> list[Column]:
    return [F.col(column).alias(alias) for column, alias in zip(columns, aliases)]

"""Dataclasses for declaring table schemas and constraints.

Parquet enforces none of these constraints. The integrity and loading jobs read the declarations
and translate them into scans, aggregations and joins.
"""

from dataclasses import dataclass

# Sentinel default value that resolves to the load timestamp.
NOW = "now"


@dataclass(frozen=True)
class Field:
    """A stored column. ``default`` uses the same format as a submitted value."""

    name: str
    type: str
    required: bool = False
    default: str | None = None
    width: int | None = None
    assigned: bool = False


@dataclass(frozen=True)
class Key:
    """A uniqueness constraint on ``columns``. Rows with a null in the key are exempt."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the id of a ``parent`` row.

    Deleting a referenced parent also deletes the child if ``cascades`` is set, and is rejected
    otherwise.
    """

    name: str
    column: str
    parent: str
    cascades: bool = False


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``broken_when`` is a Spark SQL predicate that matches violations."""

    name: str
    column: str
    broken_when: str


@dataclass(frozen=True)
class AllowedValuesRule(RowRule):
    """A row-level constraint that restricts a string column to a list of ``values``."""

    values: tuple[str, ...]


def one_of(name: str, column: str, *values: str) -> AllowedValuesRule:
    """Require ``column`` to be null or one of ``values``, ignoring case and trailing spaces."""
    in_list = ", ".join(f"'{value}'" for value in values)
    return AllowedValuesRule(
        name, column, f"lower(rtrim({column})) NOT IN ({in_list})", values
    )


@dataclass(frozen=True)
class Table:
    """A table definition. ``label`` is its display name in load summaries."""

    name: str
    label: str
    fields: tuple[Field, ...]
    primary_key: Key
    unique_keys: tuple[Key, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    domains: tuple[AllowedValuesRule, ...] = ()
    ranges: tuple[RowRule, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def assigned_id(self) -> str | None:
        """The surrogate key column generated at load time, if the table has one."""
        return next((field.name for field in self.fields if field.assigned), None)

    @property
    def submitted_fields(self) -> list[Field]:
        """The fields that an insert may specify."""
        return [field for field in self.fields if not field.assigned]

    @property
    def identity(self) -> list[str]:
        """The deduplication key: the columns that identify redelivered copies of a row."""
        return [self.assigned_id] if self.assigned_id else self.columns

    @property
    def keys(self) -> tuple[Key, ...]:
        return (self.primary_key, *self.unique_keys)

    @property
    def checks(self) -> tuple[RowRule, ...]:
        return (*self.domains, *self.ranges)

    @property
    def constraint_names(self) -> list[str]:
        return [rule.name for rule in (*self.keys, *self.foreign_keys, *self.checks)]

    @property
    def required_rules(self) -> tuple[RowRule, ...]:
        return tuple(
            RowRule(f"NN_{field.name}", field.name, f"{field.name} IS NULL")
            for field in self.fields
            if field.required
        )

    @property
    def width_rules(self) -> tuple[RowRule, ...]:
        return tuple(
            RowRule(
                f"LEN_{field.name}",
                field.name,
                f"length(rtrim({field.name})) > {field.width}",
            )
            for field in self.fields
            if field.width
        )

    @property
    def row_rules(self) -> tuple[RowRule, ...]:
        return (*self.required_rules, *self.width_rules, *self.checks)

    def check_on(self, column: str) -> RowRule:
        """Return the domain or range constraint on ``column``."""
        return {rule.column: rule for rule in self.checks}[column]

    def allowed_values(self, column: str) -> tuple[str, ...]:
        return {domain.column: domain.values for domain in self.domains}[column]

"""Stored procedures: named SQL scripts with parameters, variables, control flow and a return value.

Spark can run SQL scripts but cannot persist them. Each procedure is therefore stored as a catalog view that returns
its source text, so it persists with its namespace and can be called from any session using that catalog.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from recordloom.sources.catalog import drop_view, identifier, quote_literal

_PROCEDURE_COLUMNS = ["procedure_parameters", "procedure_returns", "procedure_body"]


def create_procedure(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Create or replace a procedure, validating its syntax without executing its body.

    ``parameters`` is a DDL string like ``"years INT, school STRING"``, and ``body`` is the SQL between BEGIN and END.
    The body sets its return value with ``SET result = ...`` and can exit early with ``LEAVE routine``.
    """
    spark.sql(
        _build_script(
            parameters, return_type, f"IF false THEN {_wrap_in_block(body)} END IF;"
        ),
        dict.fromkeys(_names(parameters)),
    )
    _require_procedure_or_absent(spark, name)
    columns = ", ".join(
        f"{quote_literal(text)} AS {column}"
        for column, text in zip(_PROCEDURE_COLUMNS, (parameters, return_type, body))
    )
    spark.sql(f"CREATE OR REPLACE VIEW {identifier(name)} AS SELECT {columns}")


def call_procedure(
    spark: SparkSession, name: str, /, *args: object, **kwargs: object
) -> object:
    """Run a procedure and return its result. Arguments are bound as parameters to prevent SQL injection."""
    parameters, return_type, body = (
        spark.table(identifier(name)).select(*_PROCEDURE_COLUMNS).first()
    )
    param_names = _names(parameters)
    if len(args) > len(param_names) or sorted(
        [*param_names[: len(args)], *kwargs]
    ) != sorted(param_names):
        raise TypeError(f"the procedure {name} takes ({parameters})")
    return spark.sql(
        _build_script(parameters, return_type, _wrap_in_block(body)),
        dict(zip(param_names, args)) | kwargs,
    ).first()[0]


def drop_procedure(spark: SparkSession, name: str) -> None:
    """Drop a procedure if it exists."""
    _require_procedure_or_absent(spark, name)
    drop_view(spark, name)


def _require_procedure_or_absent(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.table(identifier(name)).columns != _PROCEDURE_COLUMNS
    ):
        raise ValueError(f"{name} is a table or a view, not a procedure")


def _fields(parameters: str) -> StructType:
    return StructType.fromDDL(parameters) if parameters.strip() else StructType()


def _names(parameters: str) -> list[str]:
    return _fields(parameters).names


def _wrap_in_block(body: str) -> str:
    return f"routine: BEGIN\n{body}\nEND routine;"


def _build_script(parameters: str, return_type: str, statements: str) -> str:
    declarations = (
        f"DECLARE {field.name} {field.dataType.simpleString()} DEFAULT :{field.name};"
        for field in _fields(parameters)
    )
    return "\n".join(
        [
            "BEGIN",
            *declarations,
            f"DECLARE result {return_type};",
            statements,
            "SELECT result;",
            "END",
        ]
    )

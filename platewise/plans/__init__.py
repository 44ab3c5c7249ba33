"""Jobs over a data folder holding the raw tables (``venues.parquet``,
``inspections.parquet``, ``places_log.parquet``, ``search_log.parquet``,
``details_log.parquet``). Every ``run_*`` function takes ``(spark, root)`` plus optional
parameters and returns a DataFrame."""

from importlib import resources


def sql_statement(name: str) -> str:
    """The text of a DuckDB query kept next to the jobs (``<name>.sql``), stating what a job
    returns over the raw tables registered as views under their names. A line
    ``-- include <other>`` is replaced by the WITH list of ``<other>.sql`` (its text up to
    the final ``SELECT * FROM ...`` line)."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        if line.startswith("-- include "):
            included = sql_statement(line.split()[-1]).rstrip().splitlines()
            out.extend(included[:-1])
        else:
            out.append(line)
    return "\n".join(out) + "\n"

"""DuckDB reference queries, each defining the expected output of the job of the same name."""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the SQL statements, keyed by job name. They read the input tables as views."""
    scripts = [
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return dict(
        sorted(
            (script.name.removesuffix(".sql"), script.read_text("utf-8"))
            for script in scripts
        )
    )

"""Triangle counting and triangle analytics for large graphs on Apache Spark."""

from tricorn.operators.graph import Graph
from tricorn.session import build_session

__all__ = ["Graph", "build_session"]

"""Graph analytics for trip networks and follower networks, on Spark DataFrames."""

from spokewise.functions.times import Period
from spokewise.operators.graph import Graph, Message
from spokewise.operators.propagation import Rule, propagate
from spokewise.plans.iteration import NotConvergedError
from spokewise.rides.network import StationNetwork
from spokewise.sources.store import TableStore

__all__ = [
    "Graph",
    "Message",
    "NotConvergedError",
    "Period",
    "Rule",
    "StationNetwork",
    "TableStore",
    "propagate",
]

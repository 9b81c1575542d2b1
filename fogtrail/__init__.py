"""Sequential pattern mining over uncertain events, on Apache Spark."""

from fogtrail.functions.probability import Threshold
from fogtrail.jobs.files import convert_triples, mine_files
from fogtrail.operators.candidates import normalize
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.mining import mine
from fogtrail.operators.observations import unusable, usable, with_probability
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment, expected_support, filter_frequent
from fogtrail.operators.watchlist import Watchlist
from fogtrail.session import build_session

__all__ = [
    "OccurrenceIndex",
    "SequenceDatabase",
    "Threshold",
    "Watchlist",
    "build_session",
    "containment",
    "convert_triples",
    "expected_support",
    "filter_frequent",
    "mine",
    "mine_files",
    "normalize",
    "unusable",
    "usable",
    "with_probability",
]

"""Wordmill: linguistic annotation of large text corpora with Spark."""

from wordmill.plans.annotation import RunReport, run
from wordmill.plans.settings import RunSettings, Source
from wordmill.runtime.session import build_session
from wordmill.sources.resources import Resources

__all__ = ["Resources", "RunReport", "RunSettings", "Source", "build_session", "run"]

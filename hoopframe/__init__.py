"""Tournament features, ratings and forecasts from basketball box scores, on Apache Spark."""

from hoopframe.session import build_session
from hoopframe.settings import Settings
from hoopframe.sources.league import League

__all__ = ["League", "Settings", "build_session"]

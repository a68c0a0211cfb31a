"""Reconcile advertising spend and CRM outcomes into facts, reports and audits on Spark."""

from clickledger.delivered import FeedPaths
from clickledger.session import create_session
from clickledger.settings import Settings

__all__ = ["FeedPaths", "Settings", "create_session"]

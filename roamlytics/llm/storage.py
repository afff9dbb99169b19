"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from roamlytics.session import new_folder, saved

__all__ = ["new_folder", "saved"]

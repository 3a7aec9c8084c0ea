"""Lifted crude-oil volumes by province and city."""

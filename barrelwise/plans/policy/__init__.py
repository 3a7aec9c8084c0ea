"""The central bank's policy rate: its history, and how currencies respond to changes."""

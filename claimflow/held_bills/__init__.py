"""Incoming bills on hold: staging them, fixing the causes of holds, and closing those no longer held."""

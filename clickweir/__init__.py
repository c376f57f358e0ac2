"""Batch and streaming event-time analytics for e-commerce, web, advertising, login and payment logs."""

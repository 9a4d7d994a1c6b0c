"""Readers for exported governance relations and harvested inventories."""

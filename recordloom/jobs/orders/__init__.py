"""Jobs for orders, order commands and inventory."""

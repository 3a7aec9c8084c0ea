"""Jobs for the topic shared by price ticks, currency quotes and policy-rate records."""

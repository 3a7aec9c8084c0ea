"""Price ticks of oil grades: bars, averages, risk metrics and archive maintenance."""

SELECT unnest([50, 100, 250, 500]) AS k

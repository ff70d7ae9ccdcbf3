-- Total unfloored profit over the classified master.
SELECT coalesce(sum(profit), 0)::DOUBLE AS total_profit FROM classified_master

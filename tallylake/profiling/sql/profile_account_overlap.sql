select count(*) as ids_seen_as_sender_and_receiver
from (select nameorig from raw_transactions where nameorig <> '' intersect select namedest from raw_transactions)

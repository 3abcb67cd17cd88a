SELECT carrier_code, carrier_name, country FROM snapshot_carriers WHERE valid_to IS NULL AND active = 'Y'
